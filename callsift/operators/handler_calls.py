"""Input types for user handlers, and the logic that invokes a handler and builds its response.

This is the part of the handler operators that runs in the Python workers.
"""

from __future__ import annotations

import json
import traceback
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Any, NamedTuple

import pyarrow as pa

# Log formats for handler failures and refusals, and the response body for unserialisable results.
FAILURE_PREFIX = "user function error: "
ERROR_FORMAT = "Error: %s, ErrorMessage: %s"
UNSERIALISABLE_BODY = '{"error":"Error marshalling response"}'
JSON_CONTENT = "application/json"

# The status codes whose responses have no body.
_NO_BODY_STATUS_CODES = (204, 304)
_ENCODER = json.JSONEncoder(ensure_ascii=False, allow_nan=False, separators=(",", ":"))

# Formatted stack traces, keyed by the file, line and function of each frame.
_STACK_TRACE_CACHE: dict[tuple, str] = {}
_MAX_CACHED_STACK_TRACES = 256


@dataclass(frozen=True)
class Response:
    """A response sent as is, with an optional text body of any content type."""

    status_code: int = 200
    body: str = ""
    content_type: str | None = None


class CallRefusedError(Exception):
    """Raised by a handler to respond with an error envelope and log the error."""

    def __init__(
        self, message: str, detail: object = "", status_code: int = 400
    ) -> None:
        super().__init__(message, detail, status_code)
        self.refusal = str(message), str(detail), status_code


@dataclass
class Call:
    """Base class for requests and direct invocations."""

    _records: list[tuple[str, str, None]] = field(
        default_factory=list, init=False, repr=False
    )

    def log(self, message: object, level: str = "info") -> None:
        """Add a record to the function's log; it is kept even if the handler then fails."""
        self._records.append(
            (_escape_surrogates(str(level)), _escape_surrogates(str(message)), None)
        )


@dataclass
class Invocation(Call):
    """A decoded direct invocation. ``fields`` holds the typed values of the selected fields."""

    invocation_id: int
    ts: datetime
    function_name: str
    _payload_json: str = field(repr=False)
    _field_values: pa.StructScalar = field(repr=False)

    @cached_property
    def fields(self) -> dict[str, Any]:
        """The selected fields, as parsed by ``decode_bodies``."""
        return self._field_values.as_py()

    def payload(self) -> dict[str, Any] | None:
        """Parse the full body, which is a JSON object or ``null``."""
        return _parse_json(self._payload_json)


@dataclass
class Request(Call):
    """An accepted request. Headers, claims and payload are decoded lazily."""

    request_id: int
    ts: datetime
    function_name: str
    peer_ip: str | None
    method: str
    path: str
    route_id: str
    route_param: str | None
    body_read_error: str | None
    body: bytes = field(repr=False)
    _claims_json: str | None = field(repr=False)
    _header_entries: pa.ListScalar = field(repr=False)

    @cached_property
    def claims(self) -> dict[str, Any]:
        """The token's unverified claims; empty on a route without tokens."""
        return _parse_json(self._claims_json or "{}")

    @cached_property
    def headers(self) -> dict[str, list[str]]:
        """Header values in the order sent, keyed by lowercase header name."""
        merged: dict[str, list[str]] = {}
        for entry in self._header_entries.as_py() or ():
            if entry and entry["name"] is not None:
                name = entry["name"].encode().lower().decode()
                merged.setdefault(name, []).append(entry["value"] or "")
        return merged

    def header(self, name: str) -> str:
        """Return the first value of a header, or an empty string if it is missing."""
        return self.headers.get(name.lower(), [""])[0]

    def payload(self) -> dict[str, Any] | None:
        """Parse the body as one JSON object or ``null``; raise ``ValueError`` for anything else."""
        if self.body_read_error is not None:
            raise ValueError(self.body_read_error)
        try:
            value = _parse_json(self.body.decode(errors="replace"))
        except RecursionError:
            raise ValueError("nested too deeply") from None
        if value is not None and not isinstance(value, dict):
            raise ValueError("not a JSON object")
        return value


class HandlerResult(NamedTuple):
    """Output columns of a handler call. A null ``outcome`` preserves the row's existing value."""

    status_code: int
    content_type: str | None
    response_body: str
    outcome: str | None
    handler_error: str | None
    handler_log: list[tuple[str, str, str | None]]


def build_request_response(result: Any) -> Response:
    """Build a response from a handler result: ``None``, a ``Response`` or (status, JSON value)."""
    if result is None:
        return Response()
    # Use duck typing: this module is pickled by value, and user code may import its own copy.
    if hasattr(result, "content_type"):
        return result
    status_code, value = result
    if status_code in _NO_BODY_STATUS_CODES and value is None:
        return Response(status_code)
    return _json_response(status_code, value)


def build_invocation_response(data: Any) -> Response:
    """Wrap an invocation handler's return value in a ``done`` envelope."""
    return _json_response(200, {"status": "done", "data": data})


def call_handler(
    handler: Callable[[Any], Response], call: Call, debug: bool
) -> HandlerResult:
    """Run a handler on one call, isolating any failure to that call."""
    try:
        response, outcome = _invoke_handler(handler, call)
        status_code, content_type = response.status_code, response.content_type
        if not isinstance(status_code, int) or not 100 <= status_code <= 999:
            raise ValueError(f"invalid status code {status_code!r}")
        content_type = (
            None if content_type is None else _escape_surrogates(content_type)
        )
        body = _escape_surrogates(response.body)
        return HandlerResult(
            int(status_code), content_type, body, outcome, None, call._records
        )
    except (Exception, SystemExit) as exc:
        cause = _escape_surrogates(f"{FAILURE_PREFIX}{exc}")
        stack = _escape_surrogates(_format_stack_trace(exc))
        error_content = ("text/plain", f"{cause}\n{stack}") if debug else (None, "")
        return HandlerResult(
            500,
            *error_content,
            "handler_error",
            cause,
            [*call._records, ("error", cause, stack)],
        )


def _format_stack_trace(exc: BaseException) -> str:
    """Format a stack trace, caching the frames because handlers tend to fail in the same places."""
    if exc.__cause__ or exc.__context__ or isinstance(exc, BaseExceptionGroup):
        return "".join(traceback.format_exception(exc))
    frames = tuple(
        (frame.f_code.co_filename, line_no, frame.f_code.co_name, None)
        for frame, line_no in traceback.walk_tb(exc.__traceback__)
    )
    if frames not in _STACK_TRACE_CACHE:
        if len(_STACK_TRACE_CACHE) >= _MAX_CACHED_STACK_TRACES:
            _STACK_TRACE_CACHE.clear()
        _STACK_TRACE_CACHE[frames] = "".join(traceback.format_list(frames))
    exc_text = "".join(traceback.format_exception_only(exc))
    return f"Traceback (most recent call last):\n{_STACK_TRACE_CACHE[frames]}{exc_text}"


def _invoke_handler(
    handler: Callable[[Any], Response], call: Call
) -> tuple[Response, str | None]:
    try:
        return handler(call), None
    except Exception as exc:
        if not hasattr(exc, "refusal"):
            raise
        message, detail, status_code = exc.refusal
    call.log(ERROR_FORMAT % (message, detail), "error")
    envelope = {"status": "error", "data": {"error": detail, "message": message}}
    return _json_response(status_code, envelope), "refused"


def _json_response(status_code: int, value: Any) -> Response:
    try:
        return Response(status_code, _ENCODER.encode(value), JSON_CONTENT)
    except Exception:
        return Response(500, UNSERIALISABLE_BODY, JSON_CONTENT)


def _parse_json(text: str) -> Any:
    return json.loads(text, parse_int=_parse_int, parse_constant=_reject_constant)


def _parse_int(digits: str) -> int | float:
    """Parse an integer, falling back to float for valid JSON that exceeds Python's digit limit."""
    try:
        return int(digits)
    except ValueError:
        return float(digits)


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _escape_surrogates(text: str) -> str:
    """Escape lone surrogates, which UTF-8 cannot encode and which would fail the whole batch."""
    return text.encode(errors="backslashreplace").decode()
