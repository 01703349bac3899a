"""Reports of the text operators over the tables of a data folder.

Each function takes (spark, data_dir), applies one operator to its whole table
and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import alignment, decontaminate, neighbours, packing, quality, repeats, \
    search, simhash, warc, wavelet
from featurekit.llm import license_scan as licenses
from featurekit.llm import personal_data as private
from featurekit.llm.encoding import default_tokenizer


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, size and checksum of every document in the stored token shards."""
    shards = wavelet.write_token_shards(_table(spark, data_dir, "documents"), default_tokenizer())
    return wavelet.read_token_shards(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of a document with its place in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from its archive bundle."""
    index = warc.write_bundles(_table(spark, data_dir, "pages"))
    return warc.read_bundles(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with each benchmark item that it holds."""
    return decontaminate.benchmark_matches(_table(spark, data_dir, "documents"),
                                           _table(spark, data_dir, "benchmark")).drop("text_hash")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions, notices and texts of every document.

    score is 1 with a notice or licence text, one half with a bare mention only, else 0.
    """
    mentions = F.filter("matches", lambda m: m["template"].endswith("mention"))
    starts = mentions["start"]
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(found["label"])), ",")
    return licenses.scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", F.size(mentions).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(mentions).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.when(F.size("matches") > F.size(mentions), 1.0).when(F.size("matches") > 0, 0.5)
        .otherwise(0.0).alias("score"))


def _held_out() -> Column:
    """Whether a document is kept out of training: a quarter of all, by checksum of the id."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = quality.train(docs, labels.filter(~_held_out()))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = private.find_personal_data(_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != private.LEARNED)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}")
              for kind in private.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token groups and links between a byte-level and a piece tokenizer, of every document."""
    found = alignment.align_tokens(
        _table(spark, data_dir, "documents"), default_tokenizer(),
        os.path.join(os.path.dirname(default_tokenizer()), "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    items = _table(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    index = search.build_index(_table(spark, data_dir, "documents"))
    return search.search(index, items, k=10).withColumnRenamed("query_id", "item_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    asked = vectors.filter("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    return neighbours.search_graph(neighbours.build_graph(vectors), asked)
