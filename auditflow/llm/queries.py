"""Corpus jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.functions.session import scratch_dir
from auditflow.llm import decontamination, lines, mixing, packing, pii, prefix_trie, quality, sharding, simhash, topk, toxicity, whitening


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected toxicity severity of every document, and whether it counts as toxic."""
    return toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest document its near-duplicates lead to."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document, with shards near equal in bytes."""
    found = sharding.shard_documents(table(spark, tables_dir, "documents"), scratch_dir(spark, "slot-maps"))
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    found = mixing.mix(table(spark, tables_dir, "documents"))
    return found.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontamination.benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that earlier documents, or it, already hold."""
    return lines.drop_repeated_lines(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", topk.whole_components(F.col("embedding")).alias("vector"))
    return topk.top_k(vectors, F.col("vec_id") % 100 == 0)


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document. A quarter of the documents, by id, never lends its labels to the fit."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict finds by kind, and all spans."""
    found = pii.personal_data(table(spark, tables_dir, "documents"))

    def listed(spans: str) -> Column:
        kinds = F.array(*map(F.lit, pii.KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["stop"])), ",")

    counts = [F.expr(f"bigint(size(filter(base, span -> span.kind = {k})))").alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest whitened components of every embedding, one row each."""
    scaled = whitening.scaled_components(F.col("embedding"))
    vectors = whitening.usable(table(spark, tables_dir, "embeddings").select("vec_id", scaled.alias("vector")))
    model = whitening.fit_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    error = whitening.identity_error(vectors, model)
    explained = [float(part) for part in model.explained()[: whitening.COMPONENTS]]
    parts = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(explained), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document cut into pieces that fill training sequences of 4096 tokens.

    ``tokenizer`` is the path of its file, by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, tables_dir, "documents"), path)


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prefixes that conversations share once each begins with up to five turns of the first conversation of its hundred."""
    conv = F.col("conv_id")
    head = F.crc32(conv.cast("string").cast("binary")) % 6
    return prefix_trie.prefix_trie(table(spark, tables_dir, "conversations"), conv - conv % 100, head.cast("int"), 5)
