"""DuckDB SQL reference implementations, used to verify query results independently.

``NAME.sql`` is stored next to the code for query ``NAME`` and reads views named after the input
tables. It favours readability over scalability. A first line such as ``-- uses: answered`` lists
other ``.sql`` files containing shared CTEs (``name AS (...)``), and ``@name(argument)`` expands to
a macro from ``SQL_MACROS``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"

SQL_MACROS = {
    "lower": "translate(ARG, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
    "header": "coalesce([h.value FOR h IN headers IF @lower(h.name) = ARG][1], '')",
    # Decode UTF-8, replacing each maximal subpart of an ill-formed sequence with U+FFFD.
    "utf8": """coalesce(try(decode(ARG)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN regexp_extract_all(hex(ARG),
        'E0(?:[AB].(?:[89AB].)?)?|ED(?:[89].(?:[89AB].)?)?|E.(?:[89AB].){0,2}'
        || '|F0(?:[9AB].(?:[89AB].){0,2})?|F4(?:8.(?:[89AB].){0,2})?|F[1-3](?:[89AB].){0,3}'
        || '|(?:C[2-9A-F]|D.)[89AB].|..')], ''))""",
    "base64url": """CASE WHEN regexp_full_match(ARG, '[A-Za-z0-9_-]*') AND length(ARG) % 4 <> 1
        THEN try(from_base64(translate(ARG, '-_', '+/') || repeat('=', (4 - length(ARG) % 4) % 4)))
        END""",
    # Reject NaN, Infinity and trailing commas, which DuckDB allows. The round trip through VARIANT
    # keeps the last value of each duplicate key.
    "json": r"""CASE WHEN json_valid(ARG) AND NOT regexp_matches(
        regexp_replace(ARG, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
        THEN coalesce(try(ARG::JSON::VARIANT::JSON), 'null'::JSON) END""",
    "text": "CASE WHEN json_type(ARG) = 'VARCHAR' THEN json_extract_string(ARG, '$') END",
    "integer": "CASE WHEN json_type(ARG) LIKE '%BIGINT' THEN try_cast(ARG::VARCHAR AS BIGINT) END",
    "texts": """CASE WHEN json_type(ARG) = 'ARRAY' THEN [json_extract_string(item, '$')
        FOR item IN json_extract(ARG, '$[*]') IF json_type(item) = 'VARCHAR'] END""",
}


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of SQL file ``name`` in topological order."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split()
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match[str]) -> str:
        return (
            "("
            + _expand_macros(SQL_MACROS[match[1]]).replace("ARG", f"({match[2]})")
            + ")"
        )

    return re.sub(r"@(\w+)\(([^()]*)\)", expand_match, sql)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for query ``name``."""
    ctes = ",\n".join(_load_sql_files()[dep] for dep in _resolve_dependencies(name))
    body = _load_sql_files()[name]
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body)
