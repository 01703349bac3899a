"""Removes long passages that occur more than once in a corpus.

A word goes if a window of consecutive words around it occurs anywhere else. The
windows are found with compressed full-text indexes (FM-indexes), one per shard:
backward search over a wavelet matrix of the Burrows-Wheeler transform tells how
often a window occurs.

Shards are made by content, so that no passage is searched in an index that can't
hold it. Every window has an anchor, its word sequence of smallest hash among all
short ones in it; equal windows have equal anchors. Neighbouring windows with one
anchor form a passage. Anchors that occur once settle most of the corpus without
a search, and passages that occur twice as a whole are settled by their hash. What
is left are passages that share an anchor but differ somewhere; those of one
anchor go to the same shard. The passages of a very common anchor are dealt into
parts: each part is indexed by itself and searched for the passages of one part at
a time, so a task never holds more than an index and the passages it looks up.

Defined results: a null text is empty; repeated rows and repeats within a
document count as other places; windows are judged on the input, not on what is
left; a text shorter than a window stays whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.rows import KEYS, keyed_documents
from featurekit.llm.storage import store

#: Words of the sequences that anchors are chosen from.
ANCHOR_WORDS = 8
#: Passages that one index holds.
SHARD_PASSAGES = 20_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of words[start:end] for each start and end, by differences of one running sum."""
    powers = np.cumprod(np.full(len(words) + 1, _BASE, np.uint64))
    back = np.cumprod(np.full(len(words) + 1, _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    mixed = (sums[ends] - sums[starts]) * back[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= _BASE
    return mixed ^ mixed >> np.uint64(29)


def passages(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first word and number of windows of each passage of a text."""
    n = len(words) - window + 1
    if n < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    places = np.arange(len(words) - ANCHOR_WORDS + 1)
    hashes = _sequence_hashes(words, places, places + ANCHOR_WORDS)
    inside = np.lib.stride_tricks.sliding_window_view(hashes, window - ANCHOR_WORDS + 1)
    anchors = inside.argmin(axis=1) + np.arange(n)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    counts = np.diff(np.append(starts, n))
    return (hashes[anchors[starts]], _sequence_hashes(words, starts, starts + counts + window - 1),
            starts, counts)


class FMIndex:
    """Counts how often word sequences occur in a text, by backward search."""

    def __init__(self, text: np.ndarray, longest: int, n_symbols: int):
        """text: numbers below n_symbols; longest: length of the longest sequence to search for."""
        n = len(text)
        ranks, width = np.unique(text, return_inverse=True)[1] + 1, 1
        while width < longest + 1 and ranks.max() < n:  # order suffixes by twice as many words
            after = np.concatenate([ranks[width:], np.zeros(min(width, n), ranks.dtype)])
            ranks = np.unique(ranks * (n + 1) + after, return_inverse=True)[1] + 1
            width *= 2
        last_column = text[np.argsort(ranks, kind="stable") - 1]
        self.levels = max(1, (n_symbols - 1).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            ones = last_column >> level & 1
            padded = np.zeros(n // 64 * 64 + 64, np.uint8)
            padded[:n] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            self.bits.append(words)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(n - int(ones.sum()))
            last_column = np.concatenate([last_column[ones == 0], last_column[ones == 1]])
        sizes = np.bincount(text, minlength=n_symbols)
        self.first = np.cumsum(sizes) - sizes
        symbols = np.arange(len(sizes))
        self.offsets = self._descend(symbols, np.zeros(len(sizes), np.int64))
        self.n = n

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for i in range(self.levels):
            below = np.bitwise_count(self.bits[i][at >> 6] &
                                     (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = self.before[i][at >> 6] + below
            at = np.where(symbols >> self.levels - 1 - i & 1, self.zeros[i] + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting a symbol before what each range stands for."""
        shift = self.first[symbols] - self.offsets[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift

    def frequent(self, text: np.ndarray, starts: np.ndarray, length: int, least: int) -> np.ndarray:
        """Which of the sequences text[start:start + length] occur at least so often."""
        open_ = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.n)
        for i in reversed(range(length)):
            low, high = self.extend(text[starts[open_] + i], low, high)
            going = high - low >= least
            open_, low, high = open_[going], low[going], high[going]
        return np.isin(np.arange(len(starts)), open_)


def _search_shard(table: pa.Table, window: int) -> pa.Table:
    """Places of the windows of once-only passages that other passages of the shard hold."""
    data = [np.frombuffer(x, "<u8") for x in table["words"].to_pylist()]
    sizes = np.array([len(x) for x in data])
    words = np.unique(np.concatenate(data), return_inverse=True)[1] + 1
    home, sought = (table[c].to_numpy() for c in ("home", "sought"))
    starts = np.cumsum(sizes) - sizes
    # the index holds the passages at home here, each closed by a zero
    ends = np.repeat(home, sizes)
    text = np.insert(words[ends], np.cumsum(sizes[home]), 0)
    index = FMIndex(text, window, int(words.max()) + 1) if home.any() and sought.any() else None
    rows, places = [], []
    for least, asked in ((2, sought & home), (1, sought & ~home)):
        passage = np.repeat(np.flatnonzero(asked), (sizes - window + 1)[asked])
        if index is None or not len(passage):
            continue
        counts = (sizes - window + 1)[asked]
        offset = np.arange(len(passage)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = index.frequent(words, starts[passage] + offset, window, least)
        rows.append(passage[found])
        places.append(offset[found])
    row = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    start = table["start"].to_numpy()[row] + (np.concatenate(places) if places else 0)
    keys = table.select(KEYS).take(pa.array(row))
    return keys.append_column("start", pa.array(start, pa.int64())) \
        .append_column("n_windows", pa.array(np.ones(len(row), np.int64)))


def _passage_table(docs: DataFrame, window: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                found = [passages(word_hashes((t or "").encode().split()), window)
                         for t in part.column(2).to_pylist()]
                sizes = [len(f[0]) for f in found]
                keys = [np.repeat(part.column(i).to_numpy(), sizes) for i in (0, 1)]
                anchor, content, start, count = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*keys, anchor.view(np.int64), content.view(np.int64), start, count)],
                    [*KEYS, "anchor", "passage", "start", "n_windows"])

    return docs.mapInArrow(cut, "_row_id long, _row_text long, anchor long, passage long, "
                                "start long, n_windows long")


def _passage_words(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The wanted passages with the hashes of their words, read from their documents."""
    kind = wanted.schema["wanted"].dataType.simpleString().removeprefix("array<struct<").removesuffix(">>")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                words = word_hashes(row["text"].encode().split())
                for p in row["wanted"]:
                    part = words[p["start"]:p["start"] + p["n_windows"] + window - 1]
                    rows.append({k: row[k] for k in KEYS} | p | {"words": part.tobytes()})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    schema = "_row_id long, _row_text long, " + kind.replace(":", " ").replace(",", ", ") + ", words binary"
    return docs.dropDuplicates(KEYS).join(wanted, KEYS).mapInArrow(read, schema)


def _deal(words: DataFrame, n_shards: int) -> DataFrame:
    """Passages with the groups (shard, part, sought_part) that index them (home) or look them up (sought).

    A passage's own part is indexed once for each part that is looked up in it, and
    a once-only passage is looked up in every part of its anchor.
    """
    own, other = F.pmod(F.xxhash64("passage"), "n_parts"), F.col("other")
    copy = lambda part, sought_part, home, sought: F.struct(
        part.alias("part"), sought_part.alias("sought_part"), home.alias("home"), sought.alias("sought"))
    yes, no = F.lit(True), F.lit(False)
    indexed = copy(F.col("own"), other, yes, F.col("once") & (other == F.col("own")))
    looked_up = copy(other, F.col("own"), no, yes)
    return words.withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1))) \
        .withColumn("copy", F.explode(F.when(F.col("once") & (other != F.col("own")), F.array(indexed, looked_up))
                                      .otherwise(F.array(indexed)))) \
        .select(*KEYS, "start", "words", F.pmod(F.xxhash64("anchor"), F.lit(n_shards)).alias("shard"), "copy.*")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that occur at least twice: key columns, start and n_windows.

    docs has the key columns and text.
    """
    found = store(_passage_table(docs, window), "passages")
    anchors = store(found.groupBy("anchor").agg(
        F.count("*").alias("n"), (F.min("passage") != F.max("passage")).alias("differ"))
        .filter("n > 1").drop("n"), "shared-anchors")  # stored, so that a join can split a common anchor
    shared = store(found.join(anchors, "anchor"), "shared-passages")
    runs = [*KEYS, "start", "n_windows"]
    differing = shared.filter("differ")
    first = F.min(F.struct(*runs)).alias("first")
    kinds = store(differing.groupBy("anchor", "passage").agg(F.count("*").alias("n"), first), "passage-kinds")
    whole = differing.join(kinds.filter("n > 1").select("anchor", "passage"), ["anchor", "passage"], "left_semi")

    n_shards = max(1, kinds.count() // SHARD_PASSAGES)
    parts = kinds.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_PASSAGES).alias("n_parts"))
    wanted = kinds.join(parts, "anchor").select(
        "first._row_id", "first._row_text", F.struct(
            "first.start", "first.n_windows", "anchor", "passage", "n_parts",
            (F.col("n") == 1).alias("once")).alias("wanted")) \
        .groupBy(*KEYS).agg(F.collect_list("wanted").alias("wanted"))
    words = _deal(_passage_words(docs, wanted, window), n_shards)
    searched = words.groupBy("shard", "part", "sought_part").applyInArrow(
        lambda table: _search_shard(table, window),
        "_row_id long, _row_text long, start long, n_windows long")
    return shared.filter("not differ").select(runs).union(whole.select(runs)).union(searched)


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text (kept words joined by one space) of every document."""
    texts = keyed_documents(docs).select(
        *KEYS, F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    runs = repeated_windows(texts.drop("doc_id"), window).groupBy(*KEYS).agg(
        F.collect_set(F.struct("start", "n_windows")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for run in own or ():
                    keep[run["start"]:run["start"] + run["n_windows"] + window - 1] = False
                totals.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if own else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return texts.join(runs, KEYS, "left").select("doc_id", "text", "runs").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string")
