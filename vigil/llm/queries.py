"""The operators over a folder of tables, each with the digest of its result that other jobs compare."""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import bpe, chat_windows, decision_list, exact_copies, language, language_model, mixing, neighbours, rule_ensemble, simhash, token_alignment, toxicity, whitening
from vigil.llm.frames import fold
from vigil.session import configure, read_table

#: Rows of long texts that travel to Python at once.
ARROW_ROWS = "1000"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark).conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return read_table(spark, folder, "documents")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base checks and learned rules for each document: which ones a corpus keeps."""
    docs = _documents(spark, folder).select("doc_id", "text")
    rules = decision_list.fit_quality_rules(docs, read_table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
    return decision_list.apply_quality_rules(docs, rules).select("doc_id", *(F.col(f"quality.{c}") for c in counts))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned without the fourth of documents that is held out."""
    docs, held_out = _documents(spark, folder).select("doc_id", "text"), fold(F.col("doc_id"), 4) == 2
    model = rule_ensemble.fit_quality_score(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = rule_ensemble.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.7).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of each document, and digests of its ids and of the text they decode to."""
    docs = _documents(spark, folder).select("doc_id", "text")
    tokenizer = bpe.read_tokenizer(spark, tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_texts(docs, tokenizer)
    decoded = F.sha2(bpe.decode_ids(F.col("token_ids"), tokenizer).cast("binary"), 256)
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), decoded.alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes, at 5 : 2 : 1 in turn and three passes at most."""
    sized = mixing.measure_documents(_documents(spark, folder))
    mixed = mixing.mix_sources(sized, mixing.plan_sources(sized))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the tagged texts that are not held out."""
    docs, held_out = _documents(spark, folder).select("doc_id", "text", "lang"), fold(F.col("doc_id"), 5) == 0
    found = language.with_language(docs.select("doc_id", "text"), language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies that it belongs to."""
    found = simhash.near_copies(_documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a word model learned without the seventh of documents that is held out."""
    docs, held_out = _documents(spark, folder).select("doc_id", "text"), fold(F.col("doc_id"), 7) == 2
    model, counts = language_model.fit_word_model(docs.where(~held_out))
    scored = language_model.score_texts(docs, model, counts)
    columns = ("n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
    return scored.select("doc_id", held_out.alias("held_out"), *columns)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest(read_table(configure(spark), folder, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document with its nearest examples, learned without the fifth of documents that is held out."""
    docs, held_out = _documents(spark, folder).select("doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "found.evidence")


def token_links(spark: SparkSession, folder: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How each document's tokens of two tokenizers group, and how usual the linked pairs are among all documents."""
    tokenizers = os.environ.get("TOKENIZER_DIR", "")
    files = byte_level or os.path.join(tokenizers, "byte_bpe_50k.json"), pieces or os.path.join(tokenizers, "piece_bpe_32k.model")
    text = token_alignment.align(F.col("text"), token_alignment.read_tokenizers(spark, *files))
    aligned = _documents(spark, folder).select("doc_id", text.alias("found")).select("doc_id", "found.*")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def whitened_vectors(spark: SparkSession, folder: str, components: int = 4) -> DataFrame:
    """The first whitened coordinates of each vector, one row each, with how exact they are."""
    vectors, grid = whitening.with_grid(read_table(configure(spark), folder, "embeddings").select("vec_id", "embedding"))
    model, distinct = whitening.fit_whitening(vectors, grid)
    error = whitening.identity_error(distinct, grid, model, components)
    found = whitening.whiten(vectors, grid, model, components).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.array(*(F.lit(float(e)) for e in model.explained[:components])).cast("array<double>"), F.col("at"))
    columns = ((F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"))
    return found.select("vec_id", *columns, "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays. Half of all documents, by a hash of their ids, form a snapshot, and
    the others arrive as a batch."""
    docs, earlier = _documents(spark, folder).select("doc_id", "text"), fold(F.col("doc_id"), 2) == 0
    found = exact_copies.find_copies(docs.where(~earlier), exact_copies.take_snapshot(docs.where(earlier)))
    return found.withColumn("text_sha256", F.lower(F.hex("sha256"))).drop("sha256")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation as its formatted windows hold them, read back in order.

    A digest runs from a conversation's first turn to its last, so its windows pass through one task, one at a time.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, n, done = None, None, []

        def close() -> None:
            if n is not None:
                done.append(dict(zip(names, (now, n[0], n[1].hexdigest(), n[2], n[3].hexdigest(), n[4]), strict=True)))

        for batch in batches:
            for window in batch.to_pylist():
                if n is None or window["conv_id"] != now:
                    close()
                    now, n = window["conv_id"], [0, sha256(), 0, sha256(), 0]
                for role, text in chat_windows.read_turns(window["text"], window["new_from"]):
                    n[0] += 1
                    n[1].update(f"{role}\n{text}\n".encode())
                for span in window["learned"]:
                    learned = chat_windows.unescape(window["text"][span["start"] : span["end"]])
                    n[2] += len(learned)
                    n[3].update(learned.encode())
                n[4] += len(window["text"])
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done.clear()
        close()
        yield pa.RecordBatch.from_pylist(done, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema({"conv_id": number, "n_turns": number, "turns_sha256": text, "loss_chars": number, "loss_sha256": text, "formatted_chars": number})
    ordered = chat_windows.chat_windows(turns).repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
