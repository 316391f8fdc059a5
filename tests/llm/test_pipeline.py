"""All operators and stages on odd rows, empty tables and extra columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditflow.functions.session import scratch_dir
from auditflow.llm import decontamination, lines, mixing, pii, quality, sharding, simhash, toxicity
from llm.rows import ODD, documents, prose


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with documents whose extra columns carry names that operators use themselves."""
    texts = [*ODD, *[(doc, prose(doc, 40, 5)) for doc in range(20, 60)]]
    docs = documents(spark, texts)
    for name in ("size", "marks", "doc", "target", "component_id", "removed", "row", "flag"):
        docs = docs.withColumn(name, F.lit("extra"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(20, 1, 0), (21, None, None), (22, 0, 1), (22, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    spark.createDataFrame([(1, prose(30, 40)), (None, "x"), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def per_row(docs, labels, benchmark):
    """Each operator that returns one row per document."""
    model = quality.fit_quality(docs, labels)
    return {
        "toxicity": toxicity.score_toxicity(docs, labels),
        "near-duplicates": simhash.near_duplicates(docs),
        "shards": sharding.shard_documents(docs, scratch_dir(docs.sparkSession, "maps")),
        "mix": mixing.mix(docs),
        "lines": lines.drop_repeated_lines(docs),
        "benchmark": decontamination.benchmark_overlap(docs, benchmark),
        "personal data": pii.personal_data(docs),
        "quality": docs.select(quality.quality(model, F.col("text"))),
    }


def test_odd_rows_and_empty_tables(spark, tables):
    docs, labels, benchmark = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels", "benchmark"))
    n = docs.count()
    assert {name: found.count() for name, found in per_row(docs, labels, benchmark).items()} == dict.fromkeys(per_row(docs, labels, benchmark), n)
    none = [df.limit(0) for df in (docs, labels, benchmark)]
    assert not any(found.count() for found in per_row(*none).values())
    assert per_row(docs, none[1], none[2])["toxicity"].where("toxic").count() == 0


def test_stages_keep_columns_and_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).columns == docs.columns
        assert stage(spark, docs.limit(0), tables).count() == 0
    final = corpus_pipeline.run(spark, tables)
    assert final.columns == [*docs.columns, "shard"]
    ids = {row["doc_id"] for row in final.select("doc_id").collect()}
    # Document 30 is a benchmark item; of the texts without words one at most stays.
    assert 30 not in ids and len(ids & {2, 3, 4}) <= 1


def test_documents_without_ids_are_drawn_apart(spark):
    docs = documents(spark, [(None, prose(seed, 20)) for seed in range(100, 400)], source=lambda _: "a")
    rows = mixing.mix(docs, share=1.5).collect()
    taken = sum(r["size"] * r["repeats"] for r in rows)
    assert abs(taken - rows[0]["target"]) <= 20 and {r["repeats"] for r in rows} == {1, 2}
