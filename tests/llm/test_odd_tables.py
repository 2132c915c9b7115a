"""Every operator on odd and on empty tables with clashing column names."""

from __future__ import annotations

import os

import pytest
from helpers import ODD_TEXTS, odd
from pyspark.sql import functions as F

from vigil.llm import bpe, chat_windows, decision_list, language, language_model, mixing, neighbours, rule_ensemble, simhash, toxicity


@pytest.fixture(scope="module", params=["odd", "empty"])
def table(spark, request):
    return odd(spark) if request.param == "odd" else odd(spark).limit(0)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (3, 0, 1), (3, 0, 1), (4, 1, 0), (None, 0, 1), (6, None, None)], "doc_id long, quality int, toxic int")


def test_quality_rules(table, labels):
    judged = decision_list.apply_quality_rules(table, decision_list.fit_quality_rules(table, labels))
    kept = {r["doc_id"]: r["_quality"]["kept"] for r in judged.collect()}
    assert judged.count() == table.count() and not any(kept.get(i) for i in (0, 1, 2, 3))


def test_quality_score(table, labels):
    scored = rule_ensemble.score_quality(table, rule_ensemble.fit_quality_score(table, labels))
    assert scored.columns == [*table.columns, "_quality_score"] and scored.count() == table.count()
    assert scored.where("_quality_score between 0 and 1").count() == table.count()


def test_tokens_decode_to_the_text(spark, table):
    tokenizer = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(table, tokenizer).select("text", "_n_tokens", bpe.decode_ids(F.col("_token_ids"), tokenizer).alias("back"), F.size(bpe.unpack_ids(F.col("_token_ids"))).alias("n"))
    assert encoded.count() == table.count()
    assert encoded.where("back != coalesce(text, '') or n != _n_tokens").count() == 0


def test_toxicity(table, labels):
    scored = table.select(toxicity.toxicity(F.col("text"), toxicity.fit_toxicity(table, labels)).alias("t"))
    assert scored.where("t.score between 0 and 1").count() == table.count()


def test_mix(table):
    sized = mixing.measure_documents(table)
    mixed = mixing.mix_sources(sized, mixing.plan_sources(sized))
    assert mixed.count() == table.count() and mixed.where("copies is null or copies not between 0 and 3").count() == 0


def test_near_copies(table):
    found = simhash.near_copies(table)
    assert found.count() == table.count() and found.where("doc_id is not null and component_id > doc_id").count() == 0
    kept = simhash.drop_near_copies(table)
    assert kept.columns == table.columns and kept.count() == found.select("component_id").distinct().count()


def test_language(table):
    found = language.with_language(table, language.fit_languages(table))
    tags = {r["doc_id"]: r["_language"]["lang"] for r in found.collect()}
    assert found.count() == table.count() and all(tags.get(i, "und") == "und" for i in (0, 1, 2, 5))


def test_language_model(table):
    model, counts = language_model.fit_word_model(table)
    scored = language_model.score_texts(table, model, counts)
    assert scored.count() == table.count() and scored.where("score > 0 or base_score > 0 or n_known != n_tokens").count() == 0
    if scored.count():
        assert sorted(r["n_tokens"] for r in scored.collect())[:3] == [1, 1, 1] and scored.agg(F.max("n_tokens")).first()[0] == 60_001


def test_vectors(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [0.0, 0.0]), (2, None), (3, [nan, 1.0]), (4, [1.0, None]), (5, [2.0, 0.0]), (5, [2.0, 0.0]), (6, [0.0, 0.0, 1.0]), (7, [0.0, 0.0]), (None, [1.0, 1.0]), (8, [0.0, 0.0 + 1e-9])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("mine"))
    found = neighbours.nearest(table, F.col("vec_id") == 0, k=5).collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 5), (2, 8)] and found[0]["score"] == 1.0
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_chats(spark):
    turns = [(1, 0, "system", None), (1, 1, "user", ODD_TEXTS[4]), (1, 1, "user", ODD_TEXTS[4]), (None, None, None, "a"), (2, 5, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("window", F.lit("mine"))
    windows = chat_windows.chat_windows(table).collect()
    read = sorted((w["conv_id"] or 0, role, text) for w in windows for role, text in chat_windows.read_turns(w["text"], w["new_from"]))
    assert read == sorted((c or 0, r or "", t or "") for c, _, r, t in turns)
    assert chat_windows.chat_windows(table.limit(0)).count() == 0
