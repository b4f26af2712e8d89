"""``DataFrame -> DataFrame`` building blocks.

The per-call operators (cors, routes, bearer, router, bodies, envelopes, handlers, call_logs) add
columns, record errors as data and work unchanged on streaming DataFrames. The others are
general-purpose operators (lookups, sessions, ordered scans, percentiles, graphs) that tolerate
heavy key skew.
"""
