"""Expected results computed from each query's reference SQL in DuckDB."""

import duckdb

from callsift.duckdb_sql import build_statement
from callsift.sources.schemas import TABLES
from tests.builders import to_multiset

EQUIVALENT_QUERIES = {
    "stream_requests": "process_requests",
    "stream_object_upserts": "merge_object_changes",
}


def run_reference_sql(query_name, data_dir):
    """Run a query's reference SQL on ``data_dir`` and return the column names and row multiset."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = conn.sql(
            build_statement(EQUIVALENT_QUERIES.get(query_name, query_name))
        )
        return result.columns, to_multiset(result.fetchall())
