"""Add derived columns in steps.

Every Column operation is a call into the JVM, and the per-call operators need hundreds of them.
Columns are immutable and independent of any session, so those operators build their steps once per
process, in functions decorated with ``@cache``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Steps = Sequence[Mapping[str, Column]]


def with_steps(df: DataFrame, steps: Steps) -> DataFrame:
    """Add each step's columns in order, then drop the temporary ones (prefixed with ``_``)."""
    for step in steps:
        df = df.withColumns(dict(step))
    return df.drop(*{name for step in steps for name in step if name.startswith("_")})


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Add the result in a step of its own. Catalyst pushes a filter below a projection by inlining the
    projected expression once per reference. It does not push a filter below the generator that
    produces the column, while filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(expr))
