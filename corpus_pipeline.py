"""The documents of a training corpus, from raw texts to token ids, as stages that each write their result.

Run with `run(spark, folder)`, where the folder holds documents.parquet and labels.parquet.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, decision_list, frames, language, mixing, simhash
from vigil.llm.queries import ARROW_ROWS
from vigil.session import configure, read_table, work_dir

#: Documents whose language is less certain than this are rejected.
LEAST_LANGUAGE_SCORE = 0.5
#: What a text may need above its language's limit: so many bits a byte, divided by the root of its bytes. The mean of a
#: short text varies more.
SHORT_TEXT_BITS = 9.0


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base checks and no learned rule rejects."""
    _prepare(spark)
    judged = decision_list.apply_quality_rules(docs, decision_list.fit_quality_rules(docs, read_table(spark, folder, "labels")))
    return judged.where(F.col(judged.columns[-1])["kept"]).select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the tagged ones teach, and not much harder to predict than those."""
    _prepare(spark)
    found, limits = language.with_language(docs, language.fit_languages(docs)), language.fit_limits(docs)
    best = F.col(found.columns[-1])
    needed = best["bits"] - SHORT_TEXT_BITS / F.sqrt(F.greatest(F.octet_length("text"), F.lit(1)))
    kept = best["score"] >= LEAST_LANGUAGE_SCORE
    for lang, most in limits.items():
        kept &= (best["lang"] != lang) | (needed <= most)
    return found.where(kept).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    _prepare(spark)
    return simhash.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    _prepare(spark)
    key = frames.free_name(docs, "mix_key")
    plan = mixing.plan_sources(mixing.measure_documents(docs))
    mixed = mixing.mix_sources(docs.withColumn(key, mixing.order_key()), plan, key)
    copies = F.col(mixed.columns[-1])
    return mixed.where(copies > 0).withColumn(key, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids."""
    _prepare(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, bpe.read_tokenizer(spark, path))


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_languages),
    ("near copies", keep_one_copy),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's rows are written to the shared folder and read again."""
    docs, place = read_table(spark, folder, "documents"), f"{work_dir(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _prepare(spark: SparkSession) -> None:
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
