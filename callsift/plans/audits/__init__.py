"""Audits of the tokens, subjects and cross-origin requests that the router accepts."""
