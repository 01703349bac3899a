"""Turns a table of raw documents into packed training sequences.

Stages, each working on all that the one before it kept:

1. quality: documents that the quality model scores below its threshold go;
2. near_duplicates: one document of each group of near copies stays;
3. decontaminate: documents that hold a benchmark item go;
4. personal_data: personal data is masked in the text;
5. pack: the rest is tokenized and packed into sequences.

Every stage's result is stored in the shared folder before the next one starts,
so a lost executor costs at most the work of one stage. All stages but the last
return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm import decontaminate, packing, personal_data, quality, simhash
from featurekit.llm.encoding import default_tokenizer
from featurekit.llm.rows import KEYS, keyed_documents, keyed_results
from featurekit.llm.storage import store

#: Documents with a lower probability of good quality are rejected.
LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, "_score") \
        .filter(F.col("_score") >= LEAST_QUALITY).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    groups = simhash.near_duplicate_groups(docs)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = keyed_results(groups.groupBy("component").agg(first).select("first.doc_id", "first.text_hash"))
    return keyed_documents(docs).join(chosen, KEYS, "left_semi").dropDuplicates(KEYS).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    leaks = decontaminate.benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed_documents(docs).join(keyed_results(leaks), KEYS, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.mask_personal_data(docs, personal_data.find_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontaminate", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
