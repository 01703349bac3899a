"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cover the same bytes: a space and then the text. Tokens whose
byte ranges overlap are linked, and where a token of either ends at the same byte
the text is cut into groups. A lockstep merge walks all texts of a batch at once:
one state vector holds each text's place in either token sequence, a step links
the two tokens there, moves on past the one that ends first (past both at a cut)
and drops the texts that are done. Long texts enter as several runs, so that the
number of steps stays small.

How often a pair of ids is linked is counted over all texts. A task keeps its links
in a file and reports each distinct pair once; the counts of its pairs go back to
the task that reads the file. So neither a text's links nor a common pair's texts
are ever gathered in one place.

Defined results: texts that are null or empty, or that a tokenizer changes (so that its
tokens don't spell the text), have no tokens, links or groups. Repeated rows
count as texts of their own; a null id stays null; other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.encoding import ByteLevelTokenizer, ChunkIds, text_slices
from featurekit.llm.storage import new_folder, read_file, store, write_file

#: Bytes of text whose links share a file, and tokens after which a long text is cut into runs.
PART_BYTES = 16 << 20
RUN_TOKENS = 2048
#: Links that are turned back into groups at a time.
LINKS_AT_ONCE = 500_000
#: A pair of ids is kept as one number: the first id times this, plus the second.
PAIR = 1 << 32

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
           "count_sum long, groups string")


class PieceTokenizer:
    """A sentencepiece model without pieces that go on after a space.

    A text that its pieces don't spell is given as one unknown id per byte.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"{model_file} has pieces that hold a space after other characters")
        self._bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i)
                       else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.unknown = self._model.unk_id()
        self._bytes[self.unknown] = b"\xff"
        self.n_bytes = np.array([len(b) for b in self._bytes])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # the model writes a space before each text; the line end keeps it apart
        found = self._model.encode(["\n" + t for t in texts], num_threads=1)
        return [self._checked(text, ids[2:]) for text, ids in zip(texts, found)]

    def _checked(self, text: str, ids: list[int]) -> np.ndarray:
        raw = text.encode()
        if b"".join([self._bytes[i] for i in ids]) == raw:
            return np.array(ids, dtype="<u4")
        ends = [m.start() for m in re.finditer(r"(?<=\S)[ \n]", text)]
        if not ends:
            return np.full(len(raw), self.unknown, dtype="<u4")
        middle = ends[len(ends) // 2]
        return np.concatenate(self.encode([text[:middle], text[middle:]]))


def run_starts(a_end: np.ndarray, b_end: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Tokens of the first sequence where runs begin: every text's first one, and in long
    texts about every RUN_TOKENS-th whose start is also a start in the other sequence."""
    far = np.arange(RUN_TOKENS, len(a_end) - 64, RUN_TOKENS)
    ends = a_end[far[:, None] + np.arange(63)]
    meet = b_end[np.searchsorted(b_end, ends)] == ends
    far = (far + meet.argmax(axis=1) + 1)[meet.any(axis=1)]
    return np.union1d(first, far)


def link_tokens(a_end: np.ndarray, b_end: np.ndarray, a_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All links (token of a, token of b, what ends there) of texts that lie one after another.

    a_end and b_end are the bytes where tokens end, a_first the first tokens of
    texts with tokens. What ends: 1 the token of a, 2 that of b, 3 both. Returns the links in
    the order of the texts as an array of three rows, and the slots that they come
    from: a text's links have slots from the sum of its first tokens' places on.
    """
    a = run_starts(a_end, b_end, a_first)
    stop = np.append(a[1:], len(a_end))
    b = np.searchsorted(b_end, np.where(a, a_end[a - 1], 0), side="right")
    b[a == 0] = 0
    links = np.zeros((3, len(a_end) + len(b_end)), np.int32)
    slot = a + b
    while len(a):
        to_a, to_b = a_end[a], b_end[b]
        a_ends, b_ends = to_a <= to_b, to_b <= to_a
        links[0, slot], links[1, slot] = a, b
        links[2, slot] = a_ends + 2 * b_ends
        a, b, slot = a + a_ends, b + b_ends, slot + 1
        going = a < stop
        if not going.all():
            a, b, slot, stop = a[going], b[going], slot[going], stop[going]
    slots = np.flatnonzero(links[2])
    return links[:, slots], slots


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> tuple[ChunkIds, int, np.ndarray, np.ndarray]:
    a, b = ByteLevelTokenizer(byte_file, special_as_text=True), PieceTokenizer(piece_file)
    return ChunkIds(a, b), b.unknown, a.n_bytes, b.n_bytes


def _text_links(texts: pa.Array, byte_file: str, piece_file: str) -> Iterator[tuple[np.ndarray, ...]]:
    """For some texts at a time: pair and end mark of each link, and each text's number of links."""
    known, unknown, a_bytes, b_bytes = _tokenizers(byte_file, piece_file)
    texts, none = pc.fill_null(texts.cast(pa.large_string()), ""), pa.scalar("", pa.large_string())
    spaced = pc.binary_join_element_wise(none, texts, pa.scalar(" ", pa.large_string()))
    spaced = pc.if_else(pc.equal(texts, none), none, spaced)
    for (a, a_first), (b, b_first) in known.ids(spaced):
        bad = np.diff(np.append(0, np.cumsum(b == unknown))[b_first]) > 0
        if bad.any():
            keep_a, keep_b = np.repeat(~bad, np.diff(a_first)), np.repeat(~bad, np.diff(b_first))
            a_first, b_first = (np.append(0, np.cumsum(np.where(bad, 0, np.diff(f)))) for f in (a_first, b_first))
            a, b = a[keep_a], b[keep_b]
        full = a_first[:-1][np.diff(a_first) > 0]
        (at_a, at_b, ends), slots = link_tokens(np.cumsum(a_bytes[a]), np.cumsum(b_bytes[b]), full)
        yield a[at_a].astype(np.int64) * PAIR + b[at_b], ends.astype(np.int8), \
            np.diff(np.searchsorted(slots, a_first + b_first))


def _link_file(doc_ids: pa.Array, pairs: pa.Array, ends: np.ndarray, counts: np.ndarray) -> bytes:
    offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int64())
    batch = pa.RecordBatch.from_pydict({
        "doc_id": doc_ids, "pair": pa.LargeListArray.from_arrays(offsets, pairs),
        "ends": pa.LargeListArray.from_arrays(offsets, pa.array(ends))})
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _group_strings(pairs: np.ndarray, ends: np.ndarray, starts: np.ndarray, a_names: pa.Array,
                   b_names: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's groups as text, and its numbers of tokens of a, tokens of b and groups."""
    ends_a, ends_b, cut = (ends & 1) > 0, (ends & 2) > 0, ends == 3
    so_far = lambda marks: np.append(0, np.cumsum(marks))
    groups, n_a, n_b = so_far(cut), so_far(ends_a), so_far(ends_b)
    at_cut = np.flatnonzero(cut)
    a_at, b_at = np.append(0, n_a[at_cut + 1]), np.append(0, n_b[at_cut + 1])
    names = np.empty(n_a[-1] + n_b[-1], np.int64)
    # the tokens of a group: first those of a, then those of b
    links = np.flatnonzero(ends_a)
    names[np.arange(len(links)) + b_at[groups[links]]] = 2 * (pairs[links] // PAIR) + cut[links]
    links = np.flatnonzero(ends_b)
    names[np.arange(len(links)) + a_at[groups[links] + 1]] = \
        len(a_names) + 2 * (pairs[links] % PAIR) + cut[links]
    text = pa.concat_arrays([a_names, b_names]).take(pa.array(names))
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(text) + 1, 8 * text.offset)[n_a[starts] + n_b[starts]]
    # every text but an empty one ends with a mark that separates groups
    whole = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(np.ascontiguousarray(offsets)),
                                             data or pa.py_buffer(b""))
    return (pc.utf8_slice_codeunits(whole, 0, -1), *(np.diff(x[starts]) for x in (n_a, n_b, groups)))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token groups and link counts of every document, by two tokenizers.

    docs needs doc_id and text. byte_file is a byte-level BPE tokenizer (a), piece_file
    a sentencepiece model (b). Columns: doc_id, n_a and n_b (tokens), n_groups,
    n_links, n_best (links that occur in all documents as often as any link of
    their token of b), count_sum (over the links, how often their pair is linked in
    all documents) and groups: the ids of each group, those of a and b apart, as
    in "5,7|9;4|1,2".
    """
    folder = new_folder(docs.sparkSession, "token-links")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1), PART_BYTES):
                pairs, ends, counts = (np.concatenate(x) for x in zip(
                    *_text_links(batch.column(1)[part], byte_file, piece_file)))
                pairs = pa.array(pairs).dictionary_encode()
                order = np.argsort(pairs.dictionary.to_numpy())
                distinct, n = pairs.dictionary.to_numpy()[order], np.bincount(
                    pairs.indices.to_numpy(), minlength=len(order))[order]
                places = pa.array(np.argsort(order).astype(np.int32)[pairs.indices.to_numpy()])
                file = write_file(folder, "links", ".arrow",
                                  _link_file(batch.column(0)[part], places, ends, counts))
                name = int.from_bytes(os.urandom(7))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([name], pa.int64()), "file": [file],
                    "pair": pa.array([None], pa.int64()), "n": pa.array([None], pa.int64())})
                for i in range(0, len(distinct), 100_000):
                    some = distinct[i:i + 100_000]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array(np.full(len(some), name)), "file": pa.nulls(len(some), pa.string()),
                        "pair": pa.array(some), "n": pa.array(n[i:i + 100_000])})

    found = store(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                  .mapInArrow(link, "part long, file string, pair long, n long"), "token-pairs")
    pairs = found.filter("pair is not null").drop("file")
    totals = store(pairs.groupBy("pair").agg(F.sum("n").alias("total")), "token-pair-totals")
    best = totals.groupBy((F.col("pair") % PAIR).alias("b")).agg(F.max("total").alias("most"))
    totals = totals.withColumn("b", F.col("pair") % PAIR).join(best, "b") \
        .select("pair", "total", (F.col("total") == F.col("most")).alias("is_best"))
    rows = pairs.join(totals, "pair").select("part", F.lit(None).cast("string").alias("file"),
                                             "pair", "total", "is_best") \
        .unionByName(found.filter("file is not null").select("part", "file"), allowMissingColumns=True)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, a_bytes, b_bytes = _tokenizers(byte_file, piece_file)
        names = [pa.array([f"{i}{mark}" for i in range(len(n)) for mark in marks], pa.large_string())
                 for n, marks in ((a_bytes, ",|"), (b_bytes, ",;"))]
        part = pa.Table.from_batches(batches)
        file = part["file"].drop_null()[0].as_py()
        part = part.filter(pc.is_valid(part["pair"])).sort_by("pair")
        pair, total, is_best = (part[c].to_numpy() for c in ("pair", "total", "is_best"))
        batch = pa.ipc.open_stream(read_file(file)).read_next_batch()
        starts = batch.column("pair").offsets.to_numpy()
        places, ends = (batch.column(c).values.to_numpy() for c in ("pair", "ends"))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(starts, starts[at] + LINKS_AT_ONCE, side="right")) - 1)
            own, own_starts = places[starts[at]:starts[to]], starts[at:to + 1] - starts[at]
            groups, n_a, n_b, n_groups = _group_strings(pair[own], ends[starts[at]:starts[to]], own_starts, *names)
            n_best, count_sum = (np.diff(np.append(0, np.cumsum(x[own]))[own_starts]) for x in (is_best, total))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id")[at:to], "n_a": n_a, "n_b": n_b, "n_groups": n_groups,
                "n_links": np.diff(own_starts), "n_best": n_best, "count_sum": count_sum,
                "groups": groups.cast(pa.string())})
            at = to

    return rows.groupBy("part").applyInArrow(measure, ALIGNED)
