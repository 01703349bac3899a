"""Near-duplicate documents by exact comparison of SimHash fingerprints.

Fingerprints within a few bits of each other have nearly the same number of ones
in every 16-bit block. They are dealt into tiles by these four counts; two tiles
are compared only if their counts differ by no more than the radius in total,
which leaves out no pair. Within a tile pair every fingerprint meets every other
one as numpy exclusive-or and bit count. Tiles hold a bounded number of
fingerprints, and only links that connect new fingerprints leave a tile pair, so
a group of thousands of near copies doesn't turn into all its pairs.

Defined results: a null text is empty; a text without words has fingerprint zero
and is linked like any other; documents with equal fingerprints are one group;
a null id takes part but never names a group that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.components import connected_components
from featurekit.llm.rows import text_hash
from featurekit.llm.storage import store

BLOCKS, BLOCK_BITS = 4, 16


def simhash(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text over its lower-cased word shingles, repeats included."""
    from xxhash import xxh64_intdigest

    hashes, sizes = [], []
    for text in texts:
        words = (text or "").encode().lower().split()  # lower-cases A-Z only
        if 0 < len(words) < shingle_words:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        own = [xxh64_intdigest(s, 42) for s in shingles]
        hashes += own
        sizes.append(len(own))
    sizes = np.array(sizes)
    out = np.zeros(len(texts), np.uint64)
    if hashes:
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        full = np.flatnonzero(sizes)
        ones = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[full], axis=0, dtype=np.int32)
        majority = 2 * ones > sizes[full, None]
        out[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash and fingerprint (as a signed long) of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = simhash(part.column(1).to_pylist(), shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(found)],
                                                 ["doc_id", "text_hash", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash()) \
        .mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def close_links(a: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Links (two columns) that connect all fingerprints of a and b within the radius.

    Same groups as all close pairs would give, with fewer links than fingerprints.
    """
    rows, columns = [], []
    a, b = a.view(np.uint64), b.view(np.uint64)  # bit counts of signed numbers leave out the sign
    for at in range(0, len(a), 256):
        near = np.bitwise_count(a[at:at + 256, None] ^ b[None, :]) <= radius
        i, j = np.nonzero(near)
        rows.append(i + at)
        columns.append(j)
    i, j = np.concatenate(rows), np.concatenate(columns) + len(a)
    nodes = np.concatenate([a, b]).view(np.int64)
    if len(i) <= len(nodes):
        return np.stack([nodes[i], nodes[j]], axis=1)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == label).all():
            linked = np.flatnonzero(label != np.arange(len(nodes)))
            return np.stack([nodes[linked], nodes[label[linked]]], axis=1)
        label = new


def fingerprint_links(distinct: DataFrame, radius: int, tile_size: int = 2048) -> DataFrame:
    """Links (a, b) that join all fingerprints of a one-column table within the radius."""
    fp = F.col("fingerprint")
    # block counts as digits to base 64, so a difference of counts is one number
    signature = sum(F.bit_count(F.shiftrightunsigned(fp, BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1))
                    .cast("long") * 64 ** i for i in range(BLOCKS))
    steps = [sum(d * 64 ** i for i, d in enumerate(difference))
             for difference in product(range(-radius, radius + 1), repeat=BLOCKS)
             if sum(map(abs, difference)) <= radius]
    marked = distinct.select("fingerprint", signature.alias("signature"))
    # at most 17^4 signatures exist, so this table is small whatever the input
    sizes = marked.groupBy("signature").agg(F.ceil(F.count("*") / tile_size).alias("n_tiles"))
    tiles = marked.join(F.broadcast(sizes), "signature") \
        .groupBy("signature", F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile")) \
        .agg(F.collect_list("fingerprint").alias("b"))
    tiles = store(tiles, "fingerprint-tiles")
    shifted = tiles.select(
        F.explode(F.array(*[F.lit(s) for s in sorted(steps) if s >= 0])).alias("step"),
        F.col("signature").alias("own"), F.col("tile").alias("own_tile"), F.col("b").alias("a"))
    pairs = shifted.withColumn("signature", F.col("own") + F.col("step")).join(tiles, "signature") \
        .filter("step > 0 or own_tile <= tile").select("a", "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [close_links(a.values.to_numpy(), b.values.to_numpy(), radius)
                     for a, b in zip(batch.column(0), batch.column(1))]
            links = np.concatenate(found)
            links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """doc_id, text_hash, fingerprint, component and component_id of every document.

    Links join fingerprints of at most radius differing bits, over any number of
    steps. component is one fingerprint of the group, component_id its smallest doc_id.
    """
    found = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                     "distinct-fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), radius)
    groups = distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"),
                           "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = groups.join(firsts, "component").select("fingerprint", "component", "component_id")
    return found.join(labels, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")
