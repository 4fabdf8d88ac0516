"""The corpus pipeline: whole runs, and dedup stages on rows without an id of their own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import frame


def test_rows_that_repeat_or_lack_an_id_are_decided_on_one_by_one(spark):
    long = " ".join(f"word{i}" for i in range(400))
    other = " ".join(f"thing{i}" for i in range(400))
    rows = [(None, long), (None, f"{long} "), (None, f"{long} more"), (None, other), (7, other), (7, "short text")]
    docs = frame(spark, rows)
    exact = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert sorted(r["text"].strip() for r in exact.collect()) == sorted([long, f"{long} more", other, "short text"])
    near = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert near.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"].split()[0]) for r in near.collect()) == [
        (0, "word0"),
        (7, "short"),
        (7, "thing0"),
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Runs the whole pipeline over rows and labels that are written first."""

    def over(docs, labels):
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
        return corpus_pipeline.run(spark, str(tmp_path))

    return over


def test_whole_run(spark, run):
    # Invented words in ordinary casing are good here, runs of odd marks are bad.
    good = [(i, " ".join(f"Word{i}x{n % 50} and some {n} more." for n in range(90))) for i in range(40)]
    bad = [(100 + i, "#@! %^ " * (60 + i)) for i in range(40)]
    rows = [*good, *bad, (200, good[3][1]), (201, good[4][1].replace("more", "left", 1)), (202, None), (203, "")]
    labels = [(i, 1) for i, _ in good[8:]] + [(i, 0) for i, _ in bad[8:]]
    pieces = run(frame(spark, rows).withColumn("Corpus_Row", F.lit("taken")), labels).collect()
    assert {r["doc_id"] for r in pieces} == {i for i, _ in good}


def test_empty_tables(spark, run):
    assert run(frame(spark, [(1, "text")]).limit(0), []).count() == 0
