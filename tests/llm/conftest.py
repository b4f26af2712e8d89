import random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame with at most three partitions from tuples."""

    def create_df(rows, schema):
        spark_schema = StructType.fromDDL(schema)
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
        return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)

    return create_df


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that creates a DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: table(rows, "doc_id bigint, text string")
