import os

import pytest

from callsift.session import get_session
from tests import builders


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Disable the optimizing JIT compiler, which does not pay off for many short test jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition on the test rows' date, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def recorded():
    """Return a function that maps a scale factor to its recorded dataset directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return lambda scale_factor: os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture
def data_dir(tmp_path_factory):
    """Return a function that writes tables (e.g. ``requests=[...]``) and returns their directory."""
    return lambda **tables: builders.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def frame(spark):
    """Return a factory that creates a DataFrame from rows, using the named input table's schema."""
    return lambda table_name, rows: spark.createDataFrame(
        builders.to_arrow_table(table_name, rows), builders.SPARK_SCHEMAS[table_name]
    )
