"""Packing of tokenized documents into fixed-length training sequences.

Each document is cut into full windows and one remainder. Remainders are packed
by minimum bin slack: a sequence starts with the longest remainder left, and a
subset-sum table over the other lengths (one bit per reachable total) picks the
multiset that comes closest to filling the rest; walking the table back gives
how many remainders of each length to take.

Every input partition is packed by itself, in windows of a bounded number of
remainders, so no shuffle is needed and memory doesn't grow with the data. What
a window can't fill is carried into the next one; only the last sequences of a
partition are left short.

Defined results: a null or empty text is a document holding the end id alone;
repeated rows are packed as documents of their own; a null id stays null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.encoding import encoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many items of each length to take so that their total comes closest to capacity.

    counts holds the items there are of each length. Larger lengths are tried
    first; the search ends as soon as the capacity is met exactly.
    """
    reach, mask, steps = 1, (1 << capacity + 1) - 1, []
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        left, k = min(counts[length], capacity // length), 1
        while left:
            k = min(k, left)
            steps.append((length, k, reach))
            reach |= reach << length * k & mask
            left, k = left - k, 2 * k
        if reach >> capacity:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, k, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += k
            total -= length * k
    return dict(taken)


class _Packer:
    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.n_waiting = self.n_tokens = 0
        self.done: list[tuple] = []

    def emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.done.append((doc_id, start, len(ids) // 4, ids, doc_tokens, self.next_id, offset))
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> None:
        n, full = len(ids) // 4, len(ids) // 4 // self.capacity * self.capacity
        for start in range(0, full, self.capacity):
            self.emit([(doc_id, start, ids[4 * start:4 * (start + self.capacity)], n)])
        if n > full:
            self.waiting[n - full].append((doc_id, full, ids[4 * full:], n))
            self.n_waiting += 1
            self.n_tokens += n - full

    def pack(self, keep_short: bool) -> None:
        """Fill sequences from what waits; keep_short leaves the rest once one can't be filled."""
        counts = {n: len(items) for n, items in self.waiting.items()}
        while counts:
            longest = max(counts)
            counts[longest] -= 1
            taken = closest_fill({n: c for n, c in counts.items() if c}, self.capacity - longest)
            if keep_short and longest + sum(n * k for n, k in taken.items()) < self.capacity:
                break
            taken[longest] = taken.get(longest, 0) + 1
            pieces = []
            for n, k in taken.items():
                pieces += [self.waiting[n].pop() for _ in range(k)]
                counts[n] = len(self.waiting[n])
                if not counts[n]:
                    del counts[n], self.waiting[n]
                self.n_waiting -= k
                self.n_tokens -= n * k
            self.emit(pieces)

    def flush(self) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        for i in range(0, len(self.done), 4096):
            columns = zip(*self.done[i:i + 4096])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names)
        self.done = []


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   window: int = 16_384) -> DataFrame:
    """One row per piece of a document, with its token ids and place in a sequence.

    docs needs doc_id and text; other columns are ignored. Each document is its
    text's ids and then end_id. window is how many remainders are packed
    together. Columns: doc_id, start (ids of the document before the piece),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in batches:
            texts = encoder(tokenizer_file).encode(batch.column(1))
            for i, (doc_id, ids) in enumerate(zip(batch.column(0).to_pylist(), texts), 1):
                packer.add(doc_id, ids + end)
                if i % 512 and i < len(batch):
                    continue
                if packer.n_waiting >= window:
                    packer.pack(keep_short=True)
                    if packer.n_waiting >= window // 2:
                        packer.pack(keep_short=False)
                yield from packer.flush()
        packer.pack(keep_short=False)
        yield from packer.flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(pack, PIECES)
