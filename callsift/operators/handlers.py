"""Run user-defined Python handlers on requests and invocations, isolating failures per row."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from callsift.functions.secrets import mask_tokens
from callsift.operators import handler_calls
from callsift.operators.bodies import is_decoded
from callsift.operators.handler_calls import Call, Invocation, Request, Response
from callsift.operators.router import has_outcome
from callsift.sources import schemas

Handler = Callable[..., Any]

# Large request fields that can be omitted when a handler does not need them.
REQUEST_PARTS = ("body", "headers")

_TEXT_FIELDS = (
    "function_name",
    "peer_ip",
    "method",
    "path",
    "route_id",
    "route_param",
    "body_read_error",
)
_HANDLER_RESULT_SCHEMA = (
    "status_code int, content_type string, response_body string, outcome string, "
    f"handler_error string, handler_log {schemas.HANDLER_LOG}"
)


def bind_handler(handler: Handler, context: Any = None) -> Callable[[Any], Any]:
    """Adapt ``handler(request)`` or ``handler(context, request)`` to a one-argument callable.

    Anything else raises ``TypeError`` before any data is read.
    """
    is_async_or_generator = (
        inspect.iscoroutinefunction(handler)
        or inspect.isgeneratorfunction(handler)
        or inspect.isasyncgenfunction(handler)
    )
    if callable(handler) and not is_async_or_generator:
        if context is not None and _accepts_arg_count(handler, 2):
            return partial(handler, context)
        if _accepts_arg_count(handler, 1):
            return handler
        if _accepts_arg_count(handler, 2):
            return partial(handler, None)
    raise TypeError(
        f"{handler!r} is neither handler(request) nor handler(context, request)"
    )


def validate_handlers(handler: Handler | Mapping[str, Handler]) -> None:
    """Fail fast on invalid handlers, for jobs that read settings before ``apply_handler``."""
    for func in handler.values() if isinstance(handler, Mapping) else [handler]:
        bind_handler(func)


def apply_handler(
    df: DataFrame,
    handler: Handler | Mapping[str, Handler],
    context: Any = None,
    debug: bool | Column = False,
    needs: Collection[str] = REQUEST_PARTS,
) -> DataFrame:
    """Run a user handler on the requests that ``process_requests`` marked as ``handled``.

    A handler receives a ``Request`` (after ``context``, if it takes one). It can return
    ``(status_code, value)`` for JSON, a ``Response`` for other text or an empty body, or ``None``
    to keep the default empty 200. Raising ``CallRefusedError`` sets the outcome to ``refused``.
    Pass a mapping to assign a handler per ``route_id``; unmapped routes keep their empty 200.

    Any other exception gives its row the outcome ``handler_error``, status 500 and the cause in
    ``handler_error``. The body is then empty or, where ``debug`` is true, the cause and a stack
    trace. ``handler_log`` holds the handler's log records and any failure with its stack trace.
    Tokens are masked in all three. Spark retries lost tasks, so side effects must be idempotent.

    Rows are processed in a single pass with no shuffle. Only accepted requests are serialised to
    Python, in Arrow batches, and any ``REQUEST_PARTS`` not listed in ``needs`` are left empty.
    """
    if unknown := set(needs) - set(REQUEST_PARTS):
        raise ValueError(f"unknown parts {unknown}; choose from {REQUEST_PARTS}")
    should_handle = has_outcome("handled")
    if isinstance(handler, Mapping):
        by_route = {
            route_id: bind_handler(func, context) for route_id, func in handler.items()
        }
        default_handler = None
        should_handle &= F.col("route_id").isin(*by_route)
    else:
        by_route, default_handler = {}, bind_handler(handler, context)

    def respond(request: Request) -> Response:
        result = by_route.get(request.route_id, default_handler)(request)
        return handler_calls.build_request_response(result)

    body, headers = (
        F.when(F.lit(name in needs), F.col(name)) for name in REQUEST_PARTS
    )
    # Field order must match Request. Invalid UTF-8 would fail the whole batch in Python.
    request = F.struct(
        "request_id",
        "ts",
        *[F.make_valid_utf8(name).alias(name) for name in _TEXT_FIELDS],
        F.coalesce(body, F.lit(b"")).alias("body"),
        "claims_json",
        headers.alias("headers"),
    )
    return _with_handler_results(
        df, F.when(should_handle, request), Request, respond, debug
    )


def apply_invocation_handler(
    df: DataFrame,
    handler: Handler,
    context: Any = None,
    debug: bool | Column = False,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Let user code answer the direct calls that ``process_invocations`` could decode.

    A handler gets an ``Invocation`` with the columns named in ``fields``, and returns the data of
    the ``done`` envelope. In all else this is like ``apply_handler``.
    """
    bound_handler = bind_handler(handler, context)

    def respond(invocation: Invocation) -> Response:
        return handler_calls.build_invocation_response(bound_handler(invocation))

    invocation = F.struct(
        "invocation_id",
        "ts",
        F.make_valid_utf8("function_name").alias("function_name"),
        "payload_json",
        F.struct(*fields).alias("fields"),
    )
    return _with_handler_results(
        df, F.when(is_decoded(), invocation), Invocation, respond, debug
    )


def _with_handler_results(
    df: DataFrame,
    call_struct: Column,
    call_cls: type[Call],
    respond: Callable[[Any], Response],
    debug: bool | Column,
) -> DataFrame:
    """Add handler results where ``call_struct``, holding the fields of ``call_cls``, is not null."""
    result_type = to_arrow_type(StructType.fromDDL(_HANDLER_RESULT_SCHEMA))

    @F.arrow_udf(_HANDLER_RESULT_SCHEMA)
    def run_handler(structs: pa.Array, debug_flags: pa.Array) -> pa.Array:
        valid_mask = structs.is_valid()
        *flat_fields, nested_field = structs.filter(valid_mask).flatten()
        calls = map(call_cls, *map(_as_list, flat_fields), nested_field)
        call_debug_flags = _as_list(debug_flags.filter(valid_mask))
        call_results = map(
            partial(handler_calls.call_handler, respond), calls, call_debug_flags
        )
        results = [
            next(call_results) if is_valid else None
            for is_valid in _as_list(valid_mask)
        ]
        return pa.array(results, result_type)

    def mask_log_record(record: Column) -> Column:
        return F.struct(
            *[mask_tokens(record[n]).alias(n) for n in ("level", "message", "stack")]
        )

    result = F.col("_reply")
    body = F.col("_reply.response_body")
    has_result = result["status_code"].isNotNull()
    error = result["handler_error"]
    response_cols = {
        "status_code": result["status_code"],
        "content_type": result["content_type"],
        "response_body": F.when(error.isNull(), body).otherwise(mask_tokens(body)),
    }
    columns = {
        name: F.when(has_result, value).otherwise(F.col(name))
        for name, value in response_cols.items()
    }
    columns["outcome"] = F.coalesce(result["outcome"], "outcome")
    columns["handler_error"] = mask_tokens(error)
    columns["handler_log"] = F.transform(result["handler_log"], mask_log_record)
    # Marked nondeterministic so that the optimizer never duplicates the UDF call in a filter.
    results_df = df.withColumn(
        "_reply", run_handler.asNondeterministic()(call_struct, F.lit(debug))
    )
    return results_df.withColumns(columns).drop("_reply")


def _as_list(column: pa.Array) -> list:
    # Several times faster than to_pylist, which creates an Arrow scalar for every value.
    return column.to_numpy(zero_copy_only=False).tolist()


def _accepts_arg_count(handler: Handler, arg_count: int) -> bool:
    try:
        inspect.signature(handler).bind(*[None] * arg_count)
    except (TypeError, ValueError):
        return False
    return True
