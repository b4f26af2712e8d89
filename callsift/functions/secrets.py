"""Expressions that detect and mask secrets in function instance logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"
CONFIG_PREFIX = "Config:"

# Matches a startup line through the password in its first {HOST PORT USER PASSWORD ENABLED} group.
# The atomic group prevents matching a later password when the first is empty.
_PASSWORD = r"(?s)\A(?>(Config:.*?\{[^ {}]* [0-9]+ [^ {}]* )(?=[^ {}]* (?:true|false)\}))[^ {}]+"
# Matches the base64-encoded start of a JSON object and any token characters that follow.
_TOKEN_START = "eyJ"
_TOKEN = _TOKEN_START + r"[A-Za-z0-9_.-]*"


def _mask_password(line: Column) -> Column:
    return F.regexp_replace(line, _PASSWORD, f"$1{MASK}")


def mask_tokens(text: Column) -> Column:
    """Mask every complete or truncated token in the text."""
    return F.when(
        text.contains(_TOKEN_START), F.regexp_replace(text, _TOKEN, MASK)
    ).otherwise(text)


def redact(line: Column) -> Column:
    """Mask the cache password in a log line, then mask any tokens."""
    may_contain_secret = line.startswith(CONFIG_PREFIX) | line.contains(_TOKEN_START)
    return F.when(
        may_contain_secret, F.regexp_replace(_mask_password(line), _TOKEN, MASK)
    ).otherwise(line)


def password_count(line: Column) -> Column:
    """Count the passwords that ``redact`` masks (0 or 1)."""
    return F.when(line.startswith(CONFIG_PREFIX) & line.rlike(_PASSWORD), 1).otherwise(
        0
    )


def token_count(line: Column) -> Column:
    """Count the tokens that ``redact`` masks."""
    match_count = F.regexp_count(_mask_password(line), F.lit(_TOKEN))
    return F.when(line.contains(_TOKEN_START), match_count).otherwise(0)
