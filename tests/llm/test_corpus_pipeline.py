"""Stages of the corpus pipeline on documents made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from helpers import docs, odd, prose
from pyspark.sql import functions as F

import corpus_pipeline
from vigil.llm import mixing


def test_mixed_documents_meet_the_targets(spark):
    sources = ["a"] * 40 + ["b"] * 40 + ["c"] * 300
    table = docs(spark, [prose(20 + i % 30, i) for i in range(380)], sources=sources)
    taken = Counter()
    for r in corpus_pipeline.mix(spark, table, "").collect():
        taken[r["source"]] += len(r["text"].split())
    targets = {r["source"]: r["target"] for r in mixing.plan_sources(mixing.measure_documents(table)).collect()}
    assert all(abs(taken[s] - target) <= 25 for s, target in targets.items()), (taken, targets)


def test_texts_in_no_taught_language_are_left_out(spark):
    other = str.maketrans("aeioukltnrsdm", "öäüyxzqwvgjfç")  # made up: prose in letters of no tagged language
    texts = [prose(80, i) for i in range(60)] + [prose(80, i).translate(other) for i in range(60, 70)] + [prose(80, i) for i in range(70, 80)] + ["Had."]
    table = docs(spark, texts, ["en"] * 60 + [None] * 21)
    kept = {r["doc_id"] for r in corpus_pipeline.keep_languages(spark, table, "").collect()}
    assert kept == {*range(60), *range(70, 81)}


@pytest.mark.parametrize("rows", [None, 0])
def test_every_stage_takes_odd_and_empty_tables(spark, tmp_path, rows):
    """Also with columns that are named as the stages name their own."""
    table = odd(spark) if rows is None else odd(spark).limit(rows)
    for name in ("passes", "last_key", "source_size", "grid", "row", "kept"):
        table = table.withColumn(name, F.lit("mine"))
    spark.createDataFrame([(0, 1, 0), (3, 0, 1), (4, 1, 0), (None, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, table, str(tmp_path))
        assert done.columns[: len(table.columns)] == table.columns and (name == "tokens" or done.columns == table.columns), name
        assert done.where("copies != 'mine' or passes != 'mine'").count() == 0, name


def test_documents_become_tokens(spark, tmp_path):
    """Junk, other languages and near copies go, and the rest comes out as tokens in the sources' proportions."""
    texts = [prose(150, i) for i in range(120)] + [prose(150, 0) + " more"] * 3 + ["spam " * 90, "few words"]
    docs(spark, texts, sources=["a", "b"] * 62 + ["a"]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 120), 0) for i in range(125)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r["doc_id"] for r in out}
    assert kept <= set(range(123)) and len(kept & {0, 120, 121, 122}) <= 1 and len(kept) > 60
    assert all(r["n_tokens"] * 4 == len(r["token_ids"]) > 0 for r in out)
