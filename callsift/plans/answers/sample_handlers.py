"""Example handlers that demonstrate the supported signatures and return types."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from callsift.operators.handler_calls import (
    Invocation,
    CallRefusedError,
    Request,
    Response,
)

ROLE_QUOTAS = {"member": 10, "editor": 100, "owner": 1000}


def measure_url(request: Request) -> tuple[int, Any]:
    """Return the length of the body's ``data.url``.

    Covers every handler outcome: a client error, an exception, a value that is not
    JSON-serializable (for an empty URL) and success.
    """
    try:
        data = (request.payload() or {}).get("data")
    except ValueError:
        return 400, {"error": "bad body"}
    url = data.get("url") if isinstance(data, dict) else None
    if not isinstance(url, str):
        raise ValueError("missing url")
    return 200, {"length": len(url) or float("nan")}


def quota_for_role(quotas: Mapping[str, int], request: Request) -> tuple[int, Any]:
    """Return the quota for the ``role`` claim, looked up in a context shared by all requests."""
    role = request.claims.get("role")
    if not isinstance(role, str) or role not in quotas:
        raise ValueError("unknown role")
    return 200, {"quota": quotas[role]}


def acknowledge(request: Request) -> Response:
    """Return 204 No Content."""
    return Response(204)


def echo_path(request: Request) -> Response:
    """Return the request path as plain text."""
    return Response(200, request.path, "text/plain")


def deny_deletes(request: Request) -> None:
    """Raise on DELETE, leaking the caller's credentials; otherwise keep the default empty 200."""
    if request.method == "DELETE":
        raise PermissionError(f"denied:{request.header('authorization')}")


ROUTE_HANDLERS = {"hook": acknowledge, "public": echo_path, "item": deny_deletes}


def check_change(call: Invocation) -> dict[str, int] | None:
    """Reject negative amounts in BEFORE triggers and count distinct objects in AFTER triggers."""
    phase = call.fields["phase"]
    amount = call.fields["amount"]
    if call.fields["table_slug"] is None:
        raise ValueError("missing table")
    if phase == "BEFORE" and amount is not None and amount < 0:
        raise CallRefusedError("invalid amount", amount)
    if phase != "AFTER":
        return None
    object_count = len(set(call.fields["object_ids"] or ()))
    call.log(f"Changed: {object_count}")
    return {"objects": object_count}
