"""Helpers for building small test corpora. All texts are synthetic."""

import re

import duckdb
from pyspark.sql import functions as F

from callsift.duckdb_sql import build_statement
from callsift.llm.corpus import TABLES
from tests.builders import to_multiset

SYLLABLES = "ba co di fu ga he ji ko lu ma ne pi ro su ta vé wo zü".split()

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc text_hash score verdict cut sentences label node digest size marks n_words lines "
    "turns part shard rule target first"
).split() + ["a.b"]

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "?!… 12"),
    (None, "a row without an id"),
    (None, None),
    (9005, "the same row twice"),
    (9005, "the same row twice"),
    (9005, "another text under that id"),
]


def words(rng, num_words, syllables=SYLLABLES):
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng, num_words, syllables=SYLLABLES):
    return " ".join(words(rng, num_words, syllables))


def alphanumeric_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def with_conflicting_columns(df):
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def preserves_conflicting_columns(df):
    distinct_rows = (
        df.select(*[F.col(f"`{name}`") for name in CONFLICTING_COLUMNS])
        .distinct()
        .collect()
    )
    return [list(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]


def run_reference_sql(query_name, data_dir):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return to_multiset(conn.sql(build_statement(query_name)).fetchall())
