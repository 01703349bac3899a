"""Decoding of IDX image and label files (the classic handwritten-digit layout).

An images file is a big-endian header -- magic 2051, record count, rows,
columns -- followed by rows x columns unsigned bytes per record; a labels
file is magic 2049 and a count followed by one byte per record.  Either may
be gzip-compressed.  Files are paired by split and name stem; record i of the
images file goes with record i of the labels file.

Files arrive as rows of a table (name, bytes).  Pairing is a Spark
aggregation keyed by (split, stem); decoding runs per pair inside
``mapInPandas`` so each task holds one shard's bytes at a time, never the
whole collection.
"""

from __future__ import annotations

import gzip
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IMAGE_MAGIC = 2051
LABEL_MAGIC = 2049
SIDE = 28
CLASSES = 10
_EMIT_ROWS = 512

DECODED_SCHEMA = ("split string, stem string, record int, label int, pixels array<int>, "
                  "reason string")


def with_stems(files: DataFrame) -> DataFrame:
    """Add the pairing key: the name without the kind suffix and an optional ``.gz``."""
    base = F.regexp_replace("file_name", r"\.gz$", "")
    kind = (F.when(base.endswith("-images-idx3-ubyte"), "images")
            .when(base.endswith("-labels-idx1-ubyte"), "labels"))
    stem = F.regexp_replace(base, r"-(images-idx3|labels-idx1)-ubyte$", "")
    return files.select("split", stem.alias("stem"), kind.alias("file_kind"),
                        F.col("file_name").endswith(".gz").alias("gz"), "content")


def pair_files(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (split, stem) with both files' bytes and how many of each kind exist."""
    f = with_stems(files)
    is_img, is_lab = F.col("file_kind") == "images", F.col("file_kind") == "labels"
    pairs = f.groupBy("split", "stem").agg(
        F.count_if(is_img).alias("n_images"), F.count_if(is_lab).alias("n_labels"),
        F.first(F.when(is_img, F.col("content")), ignorenulls=True).alias("images"),
        F.first(F.when(is_img, F.col("gz")), ignorenulls=True).alias("images_gz"),
        F.first(F.when(is_lab, F.col("content")), ignorenulls=True).alias("labels"),
        F.first(F.when(is_lab, F.col("gz")), ignorenulls=True).alias("labels_gz"))
    # spread shards over tasks: each task then holds only a few files' bytes
    return pairs.repartition(partitions or pairs.sparkSession.sparkContext.defaultParallelism,
                             "split", "stem")


def _unpack(data: bytes | None, gz: bool | None) -> bytes | None:
    if data is None:
        return None
    return gzip.decompress(data) if gz else bytes(data)


def check_pair(images: bytes | None, labels: bytes | None):
    """(count, None) for a valid pair, else (None, reason)."""
    if images is None or labels is None:
        return None, "missing images file" if images is None else "missing labels file"
    if len(images) < 16 or len(labels) < 8:
        return None, "header cut short"
    magic_i, count_i, rows, cols = struct.unpack(">IIII", images[:16])
    magic_l, count_l = struct.unpack(">II", labels[:8])
    if magic_i != IMAGE_MAGIC or magic_l != LABEL_MAGIC:
        return None, "bad magic number"
    if rows != SIDE or cols != SIDE:
        return None, "image size is not 28 x 28"
    if count_i != count_l:
        return None, "record counts differ"
    if len(images) != 16 + SIDE * SIDE * count_i:
        return None, "images length does not match its header"
    if len(labels) != 8 + count_l:
        return None, "labels length does not match its header"
    if count_l and np.frombuffer(labels, dtype=np.uint8, offset=8).max() >= CLASSES:
        return None, "label outside 0 to 9"
    return count_i, None


def decode_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per pair: validate and emit one row per record, or one row with the reason."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            reason = None
            try:
                if row.n_images > 1 or row.n_labels > 1:
                    raise ValueError("more than one file of a kind")
                images = _unpack(row.images, row.images_gz)
                labels = _unpack(row.labels, row.labels_gz)
                count, reason = check_pair(images, labels)
            except (OSError, EOFError, ValueError, struct.error) as err:
                count, reason = None, f"unreadable: {err}"
            if reason is not None:
                yield pd.DataFrame({"split": [row.split], "stem": [row.stem], "record": [None],
                                    "label": [None], "pixels": [None], "reason": [reason]})
                continue
            pix = np.frombuffer(images, dtype=np.uint8, offset=16).reshape(count, SIDE * SIDE)
            lab = np.frombuffer(labels, dtype=np.uint8, offset=8)
            for start in range(0, count, _EMIT_ROWS):
                stop = min(count, start + _EMIT_ROWS)
                yield pd.DataFrame({
                    "split": row.split, "stem": row.stem,
                    "record": np.arange(start, stop, dtype=np.int32),
                    "label": lab[start:stop].astype(np.int32),
                    "pixels": list(pix[start:stop].astype(np.int32)),
                    "reason": None})


def decode(files: DataFrame) -> DataFrame:
    """Decoded records and rejected pairs in one table (``reason`` NULL for records)."""
    return pair_files(files).mapInPandas(decode_pairs, DECODED_SCHEMA)
