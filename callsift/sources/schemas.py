"""Declared schemas of the input tables. Timestamps are ``timestamp_ntz`` values in UTC."""

HEADERS = "array<struct<name:string,value:string>>"
HANDLER_LOG = "array<struct<level:string,message:string,stack:string>>"

# Calls to a function's router. Rows with the same request_id are duplicates.
REQUESTS = (
    "request_id bigint, ts timestamp_ntz, stored_at timestamp_ntz, function_name string, "
    f"peer_ip string, method string, path string, headers {HEADERS}, "
    "body binary, body_read_error string"
)

# Direct JSON calls. Rows with the same invocation_id are duplicates.
INVOCATIONS = (
    "invocation_id bigint, ts timestamp_ntz, stored_at timestamp_ntz, function_name string, "
    "parent_id bigint, body binary, body_read_error string"
)

# Raw lines of JSON Lines captures. line_id is unique and increases in write order.
CAPTURE_LINES = "line_id bigint, file_name string, line string"

# Instance log output. Rows with the same instance_id and line_no are duplicates.
LOG_LINES = "instance_id bigint, line_no bigint, ts timestamp_ntz, function_name string, line string"

PEER_LABELS = "peer_ip string, abusive boolean"

ROUTE_RULES = (
    "rule_id bigint, function_name string, priority int, route_id string, path_regex string, "
    "methods array<string>, requires_token boolean, has_handler boolean"
)

CORS_POLICIES = (
    "function_name string, allowed_origins array<string>, allowed_methods array<string>, "
    "allowed_headers array<string>"
)

DEPLOYMENTS = "deployment_id bigint, function_name string, deployed_at timestamp_ntz, debug_build boolean"

TABLES = {
    "requests": REQUESTS,
    "invocations": INVOCATIONS,
    "capture_lines": CAPTURE_LINES,
    "log_lines": LOG_LINES,
    "peer_labels": PEER_LABELS,
    "route_rules": ROUTE_RULES,
    "cors_policies": CORS_POLICIES,
    "deployments": DEPLOYMENTS,
}
