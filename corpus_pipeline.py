"""Turns the raw documents into a training mix, stage by stage.

Each stage is a function of ``(spark, docs, tables_dir)``; what it returns is
written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontaminate, line_dedup, mixing, near_duplicates, quality
from blotter.llm.shared import stored
from blotter.tables import read_input


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects. Null and empty texts are scored like others; repeated rows share their fate."""
    scored = quality.score_quality(docs, read_input(spark, tables_dir, "labels"))
    return scored.where(F.col("score") >= 0.5).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that many documents share. All documents stay, even if no line is left."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, once.

    Rows without an id are grouped by their text, and dropped if a row with an id has it.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    others = groups.where("doc_id <> group_id").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.where("doc_id is not null").join(others, "doc_id", "left_anti").select(*docs.columns)

    text = F.coalesce("text", F.lit(""))
    hashes = [F.xxhash64(text).alias("_x"), F.xxhash64(F.lit(1), text).alias("_y")]
    unnamed = docs.where("doc_id is null").select("*", *hashes)
    named = docs.where("doc_id is not null").select(*hashes)
    unnamed = unnamed.join(named, ["_x", "_y"], "left_anti").select(*docs.columns)

    # Only rows that may be there more than once are shuffled with their texts.
    again = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).union(unnamed)
    again = again.groupBy("doc_id", F.when(F.col("doc_id").isNull(), text)).agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(again)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item. Rows without an id are told apart by their text."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256), F.lit(""))
    keyed = docs.withColumn("_key", key)
    leaks = decontaminate.find_leaks(keyed.select(F.col("_key").alias("doc_id"), "text"), read_input(spark, tables_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``copies`` saying how often. It never takes texts without a word."""
    return mixing.mix_to_targets(docs).where("copies > 0")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``."""
    docs = read_input(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
