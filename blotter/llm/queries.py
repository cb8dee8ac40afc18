"""The corpus operators applied to whole tables, with their results as digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontaminate, fingerprints, html_text, line_dedup, mixing, near_duplicates, quality, spans, top_products, whitening
from blotter.llm.personal_data import find_personal_data
from blotter.llm.repeated_strings import remove_repeated_strings
from blotter.llm.secrets import find_secrets
from blotter.llm.shared import stored
from blotter.llm.vectors import whole_vectors
from blotter.tables import read_input


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row for each pair."""
    return decontaminate.find_leaks(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from training."""
    docs = quality.score_quality(read_input(spark, tables_dir, "documents"), read_input(spark, tables_dir, "labels"))
    return docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near-duplicates."""
    return near_duplicates.near_duplicate_groups(read_input(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes."""
    docs = read_input(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_to_targets(docs).select("doc_id", "size", "source_size", "target", "taken")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the lines that recur in five or more."""
    docs = line_dedup.drop_repeated_lines(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets."""
    found = find_secrets(read_input(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    counts = [spans.count_of(F.col("shaped"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(spans.written(F.col("shaped")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans.written(F.col("secrets")).alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    found = find_personal_data(read_input(spark, tables_dir, "documents"))
    counts = [spans.count_of(F.col("exact"), kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    digest = F.sha2(spans.written(F.col("exact")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, spans.written(F.col("found")).alias("spans"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close every document's fingerprint is to that of its edited text, and to the next document's."""
    rows = fingerprints.compare_with_edits(read_input(spark, tables_dir, "documents"))
    own, edited = F.col("fingerprint"), F.col("edited_fingerprint")
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(own).alias("fingerprint"),
        fingerprints.as_text(edited).alias("edited_fingerprint"),
        fingerprints.likeness(own, edited).alias("near_edited"),
        fingerprints.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(read_input(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without long strings that the corpus holds more than once."""
    docs = remove_repeated_strings(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the leading components of them all, at unit variance."""
    vectors = whole_vectors(read_input(spark, tables_dir, "embeddings"), "embedding")
    return whitening.whiten(stored(vectors.select("vec_id", "x"), "whole-vectors"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners by inner product, among all embeddings, of each whose id is divisible by 50."""
    vectors = whole_vectors(read_input(spark, tables_dir, "embeddings"), "embedding")
    return top_products.top_products(vectors, F.col("vec_id") % 50 == 0)
