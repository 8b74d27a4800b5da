"""Every stage of the corpus pipeline, on documents and labels made up for the test."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, lines_removed string, n_chars long"
BENCHMARK = "which planet of the ones that we know turns around our sun the fastest of all"


def _text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def folder(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, BENCHMARK), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    shared = _text(rng, 12)
    rows = {i: _text(rng, 60) for i in range(1, 21)}
    rows |= {5: f"{rows[5]}\n{shared}", 6: f"{rows[6]}\n{shared}", 7: f"{rows[7]} {BENCHMARK}",
             8: " ".join([*rows[4].split()[:-1], "changed"]), 9: None, 10: "", 11: shared}
    return rows


def _run(spark, stage, rows, folder):
    docs = spark.createDataFrame([(i, text, "x", "mine", len(text or "")) for i, text in rows.items()], DOCUMENTS)
    return dict(corpus_pipeline.STAGES)[stage](spark, docs, folder), docs


def test_lines_and_their_counts(spark, rows, folder):
    out, docs = _run(spark, "line_dedup", rows, folder)
    found = {r.doc_id: r for r in out.collect()}
    assert out.schema == docs.schema and all(r.lines_removed == "mine" for r in found.values())
    # 8 is within a word of 4, and 11 stands in 5: nothing is left of them
    assert found.keys() == rows.keys() - {8, 11}
    changed = {i for i, r in found.items() if r.text != rows[i]}
    assert changed == {6} and found[6].n_chars == len(found[6].text) == len(rows[6].split("\n")[0])


def test_near_duplicates_and_contaminated_documents_go(spark, rows, folder):
    rows = rows | {12: rows[1], 13: rows[1].upper()}
    assert {r.doc_id for r in _run(spark, "near_dedup", rows, folder)[0].collect()} == rows.keys() - {8, 12, 13}
    assert {r.doc_id for r in _run(spark, "decontamination", rows, folder)[0].collect()} == rows.keys() - {7}


def test_without_labels_the_classifier_keeps_all(spark, rows, folder):
    assert {r.doc_id for r in _run(spark, "quality_classifier", rows, folder)[0].collect()} == rows.keys()


def test_all_stages_in_turn_and_without_documents(spark, rows, folder):
    docs = [(i, text, "x", "mine", 0) for i, text in rows.items()] + [(None, "No id.", None, None, None)] * 2
    for name, table in (("some", docs), ("none", [])):
        base = f"{folder}/{name}"
        spark.createDataFrame(table, DOCUMENTS).write.parquet(f"{base}/documents.parquet")
        for other in ("benchmark", "labels"):
            spark.read.parquet(f"{folder}/{other}.parquet").write.parquet(f"{base}/{other}.parquet")
        found = {r.doc_id for r in corpus_pipeline.run(spark, base).select("doc_id").collect()}
        assert found == ((rows.keys() - {7, 8, 11}) | {None} if table else set())
