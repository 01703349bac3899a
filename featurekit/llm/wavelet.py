"""Token shards stored as wavelet matrices.

A shard file holds the token ids of consecutive documents as succinct bit
planes, most significant bit first. At every plane the ids are dealt stably
into those with a 0 and those with a 1, so counting ones up to a position
(rank) leads from plane to plane. One file so gives token access, counts of a
token in any range, and the places where it occurs, without decoding the rest.

Documents are range-partitioned and sorted by id, so shards follow each other in
id order and each document's place in the whole token stream is known.

Defined results: a null or empty text is the end id alone; rows with a null id
come first; repeated ids stay next to each other, ordered by text.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.encoding import encoder
from featurekit.llm.storage import new_folder, read_file, store, write_file

MAGIC = b"WVMX"
#: Bits between two stored counts of ones.
BLOCK = 512
_HEADER = struct.Struct("<4sIQ")

SHARDS = "part int, part_start long, n_tokens long, file string"
TOKENS = "doc_id long, start long, ids binary"


class WaveletMatrix:
    """A sequence of unsigned integers with rank and select on every value."""

    def __init__(self, planes: list[np.ndarray], n: int):
        self.n, self.planes = n, planes
        per_block = BLOCK // 8
        self._before = []
        for plane in planes:
            ones = np.bitwise_count(plane).astype(np.int64)
            blocks = np.add.reduceat(ones, np.arange(0, len(ones), per_block)) if len(ones) else ones
            self._before.append(np.concatenate([[0], np.cumsum(blocks)]))
        self._zeros = [n - int(b[-1]) for b in self._before]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        planes, n = [], len(values)
        if values.max(initial=0) < 1 << 16:
            values = values.astype("<u2")
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit & 1).astype(bool)
            planes.append(np.packbits(ones))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(planes, n)

    def _rank1(self, level: int, i: int) -> int:
        """Ones among the first i bits of a plane."""
        start = i // BLOCK * BLOCK
        bits = np.unpackbits(self.planes[level][start // 8:(i + 7) // 8])[:i - start]
        return int(self._before[level][i // BLOCK]) + int(bits.sum())

    def access(self, i: int) -> int:
        """The value at position i."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[i // 8]) >> 7 - i % 8 & 1
            ones = self._rank1(level, i)
            i = self._zeros[level] + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, start), self._rank1(level, end)
            if value >> len(self.planes) - 1 - level & 1:
                start, end = self._zeros[level] + a, self._zeros[level] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in positions start to end (exclusive)."""
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def select(self, value: int, k: int) -> int:
        """The position of the k-th occurrence (from 0) of a value."""
        a, b = self._range(value, 0, self.n)
        if not 0 <= k < b - a:
            raise IndexError(f"{value} occurs {b - a} times")
        i = a + k
        for level in reversed(range(len(self.planes))):
            one = value >> len(self.planes) - 1 - level & 1
            i = self._select_bit(level, one, i - self._zeros[level] if one else i)
        return i

    def _select_bit(self, level: int, one: int, k: int) -> int:
        before = self._before[level]
        if not one:
            before = np.minimum(np.arange(len(before)) * BLOCK, self.n) - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        first = block * BLOCK
        bits = np.unpackbits(self.planes[level][first // 8:(first + BLOCK) // 8])[:self.n - first]
        return first + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def values(self) -> np.ndarray:
        """The whole sequence, merged back plane by plane."""
        out = np.zeros(self.n, "<u2" if len(self.planes) <= 16 else "<u4")
        for bit, plane, zeros in zip(range(len(self.planes)), reversed(self.planes),
                                     reversed(self._zeros)):
            ones, above = np.unpackbits(plane, count=self.n).astype(bool), np.empty_like(out)
            above[~ones] = out[:zeros]
            above[ones] = out[zeros:] | out.dtype.type(1 << bit)
            out = above
        return out.astype("<u4")


def shard_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One shard file: header, then the compressed ids of documents, lengths and bit planes."""
    matrix = WaveletMatrix.build(ids)
    known = np.array([x is not None for x in doc_ids])
    sections = [np.packbits(known), np.array([x or 0 for x in doc_ids], "<i8"),
                np.array(lengths, "<u4"), *matrix.planes]
    packed = [zstandard.compress(s.tobytes(), 1) for s in sections]
    sizes = np.array([len(p) for p in packed], "<u8").tobytes()
    return _HEADER.pack(MAGIC, len(packed), len(ids)) + sizes + b"".join(packed)


def open_shard(data: bytes) -> tuple[list[int | None], np.ndarray, WaveletMatrix]:
    """Document ids, document lengths and tokens of a shard file."""
    magic, n_sections, n = _HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token shard")
    sizes = np.frombuffer(data, "<u8", n_sections, _HEADER.size)
    sections, at = [], _HEADER.size + sizes.nbytes
    for size in sizes.tolist():
        sections.append(zstandard.decompress(data[at:at + size]))
        at += size
    doc_ids = np.frombuffer(sections[1], "<i8")
    known = np.unpackbits(np.frombuffer(sections[0], np.uint8), count=len(doc_ids))
    planes = [np.frombuffer(s, np.uint8) for s in sections[3:]]
    return ([x if k else None for x, k in zip(doc_ids.tolist(), known)],
            np.frombuffer(sections[2], "<u4"), WaveletMatrix(planes, n))


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int = 0,
                       shard_tokens: int = 1_000_000) -> DataFrame:
    """Write all documents' token ids, each followed by end_id, in ascending doc_id order.

    Returns the stored list of shard files: part and part_start (tokens of the
    part before the shard) order them, n_tokens counts their tokens.
    """
    folder = new_folder(docs.sparkSession, "token-shards")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        doc_ids, texts_ids, n, written = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts_ids), "<u4")
            file = write_file(folder, f"tokens-{part:06d}", ".wvm",
                              shard_bytes(doc_ids, [len(x) // 4 for x in texts_ids], ids))
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "part_start": [written],
                 "n_tokens": [len(ids)], "file": [file]})

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(),
                                   encoder(tokenizer_file).encode(batch.column(1))):
                doc_ids.append(doc_id)
                texts_ids.append(ids + end)
                n += len(ids) // 4 + 1
                if n >= shard_tokens:
                    yield shard()
                    doc_ids, texts_ids, n, written = [], [], 0, written + n
        if n:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return store(ordered.mapInArrow(write, SHARDS), "token-shard-list")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start (tokens of all documents before it), ids."""
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    files = shards.join(parts, "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                doc_ids, lengths, matrix = open_shard(read_file(row["file"]))
                data, ends = matrix.values().tobytes(), np.cumsum(lengths, dtype=np.int64)
                starts = ends - lengths
                for i in range(0, len(doc_ids), 1024):
                    spans = zip(starts[i:i + 1024].tolist(), ends[i:i + 1024].tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids[i:i + 1024], pa.int64()),
                         pa.array(starts[i:i + 1024] + row["start"]),
                         pa.array([data[4 * a:4 * b] for a, b in spans], pa.binary())],
                        ["doc_id", "start", "ids"])

    # one small row stands for a whole file: spread them evenly
    return files.repartition(max(1, shards.count())).mapInArrow(read, TOKENS)
