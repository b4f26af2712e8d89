"""Tests that each pipeline stage removes only the content it targets. All texts are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from callsift.llm.corpus import TABLES
from tests.builders import to_multiset
from tests.llm import corpora as c
from tests.test_lost_executor import simulate_executor_loss


@pytest.fixture
def folder(table, tmp_path):
    def write_tables(texts, benchmark_rows):
        rows = [
            (n, text, None if n == 1 else "aa", None, len(text or ""))
            for n, text in texts
        ]
        table(rows, TABLES["documents"]).write.parquet(f"{tmp_path}/documents.parquet")
        table(benchmark_rows, TABLES["benchmark"]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def planted(folder, rng):
    def make_sentences(count):
        return " ".join(
            c.random_text(rng, rng.randint(6, 14)) + "." for _ in range(count)
        )

    passage = make_sentences(7)
    benchmark_text = make_sentences(3)
    texts = {n: make_sentences(20) for n in range(30)} | {
        None: make_sentences(9),
        30: make_sentences(9000),
    }
    texts |= {
        40: None,
        41: "",
        42: "1234 5678",
        50: texts[0],
        51: texts[1] + " bacodi.",
    }
    texts |= {
        60: f"{make_sentences(9)}\n{passage}",
        61: f"{passage}\nGahe jiko luma.\n{make_sentences(9)}",
    }
    texts |= {
        62: passage,
        70: f"{make_sentences(9)} {benchmark_text} {make_sentences(9)}",
    }
    return (
        folder([*texts.items(), (2, texts[2])], [(1, benchmark_text), (None, None)]),
        texts,
    )


def test_each_stage_removes_only_targeted_content(spark, planted, tmp_path):
    data_dir, texts = planted
    docs = c.with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    expected_dtypes = docs.dtypes
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(40, 41, 42), (50, 51), [62], [70]]
    ):
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        if name == "substring_dedup":
            texts[61] = texts[61].partition("\n")[2]
        assert docs.dtypes == expected_dtypes
        assert set(to_multiset(docs.select("doc_id", "text", "n_chars"))) == {
            (n, text, len(text)) for n, text in texts.items()
        }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert to_multiset(pieces.filter("start = 0").select("doc_id")) == to_multiset(
        (n,) for n in texts
    )


def test_pipeline_recovers_from_executor_loss(spark, planted, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    pieces = corpus_pipeline.run_pipeline(spark, planted[0])
    assert {row.doc_id for row in pieces.select("doc_id").collect()} == {
        None,
        *range(31),
        60,
        61,
    }


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run_pipeline(spark, folder([], [])).isEmpty()
