"""Matching results of an operator to the rows of its documents.

A doc_id may be missing or repeated with another text, so rows are told apart by
doc_id and a hash of the text. Operators return both, and equal rows share their
results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["_row_id", "_row_text"]


def text_hash() -> Column:
    """The hash of the text column that operators return as text_hash."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def keyed_documents(docs: DataFrame) -> DataFrame:
    """docs with the key columns."""
    return docs.withColumns({"_row_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)),
                             "_row_text": text_hash()})


def keyed_results(found: DataFrame) -> DataFrame:
    """An operator's result with the key columns in place of doc_id and text_hash."""
    return found.withColumns({"_row_id": F.coalesce("doc_id", F.lit(-1)), "_row_text": F.col("text_hash")}) \
        .drop("doc_id", "text_hash")
