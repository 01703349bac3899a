"""Ranked lexical search over an inverted index in shards.

Each task turns its documents into shards of a bounded size. A shard numbers its
documents by length and holds one row per term: the documents with the term in
compressed blocks, and for each block its last document, its largest term count and
its shortest document. Whatever the corpus's totals are, these bound the
score of every document of the block.

A search visits ranges of a shard's documents, the most promising first. Terms
whose bounds together can't reach the k-th best score so far aren't essential: only
documents of the other terms are candidates, and a candidate is dropped as soon as
the bounds of its blocks rule it out, before these blocks are read. Each shard
gives its k best documents for every query; Spark keeps the k best of all shards.

Terms are runs of letters, digits and characters beyond ASCII, with A to Z as a to z.
A document's score adds up, over a query's terms with repeats,
w * ((10^9 * tf) div (1000 * tf + 8 * m)): tf is how often the document has the
term, w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) for N documents of which df have the term,
and m = 25 + 75 * (terms of the document) * N div (terms of all).

Defined results: null and texts without terms match nothing and don't count in N.
Repeated rows are documents of their own; a document without id comes after others of
its score. Equal queries are asked once; a query without terms, or whose
terms no document has, has no rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.encoding import gather_runs, string_array, string_parts
from featurekit.llm.storage import store

#: Limits of a shard, the documents in a block and in a range that is searched at a time.
SHARD_BYTES, SHARD_DOCS = 24 << 20, 60_000
BLOCK, RANGE = 64, 2048
#: Queries that are searched together, and bytes of their terms up to which these are broadcast.
QUERY_BLOCK = 512
BROADCAST_BYTES = 32 << 20

#: Rows without a term hold a shard's documents: their lengths and ids in place of postings and blocks.
INDEX = "shard long, term string, n_docs long, n_terms long, postings binary, blocks binary"
NO_ID = np.iinfo(np.int64).max

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TERM = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts, one after another, and the place of each text's first one."""
    data, starts = string_parts(texts)
    inside = _TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    own = starts[:-1][starts[:-1] < starts[1:]]
    begins[own] = inside[own]
    begins, kept = np.flatnonzero(begins), np.append(0, np.cumsum(inside))
    terms = string_array(_LOWER[data[inside]], np.append(kept[begins], kept[-1]))
    return terms, np.searchsorted(begins, starts)


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as many bytes as they need, 7 bits in each, and the place after each number."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for i in range(5):
        more = sizes > i
        out[(ends - sizes)[more] + i] = (values[more] >> 7 * i & 127) | np.where(sizes[more] > i + 1, 128, 0)
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    first = np.append(0, last[:-1] + 1)
    values = (data[first] & 127).astype(np.int64)
    for i in range(1, 5):
        more = np.flatnonzero(last - first >= i)
        if not len(more):
            break
        values[more] |= (data[first[more] + i] & 127).astype(np.int64) << 7 * i
    return values


def _shard(doc_ids: np.ndarray, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    """The index rows of some documents."""
    terms, first = split_terms(texts)
    lengths = np.diff(first)
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return
    rank = np.zeros(len(lengths), np.int64)
    rank[order] = np.arange(len(order))
    terms = terms.dictionary_encode()
    places = terms.indices.to_numpy().astype(np.int64) * len(order) + np.repeat(rank, lengths)
    places.sort()
    new = np.flatnonzero(np.diff(places, prepend=-1))
    counts = np.diff(np.append(new, len(places)))
    term, doc = np.divmod(places[new], len(order))
    first = np.flatnonzero(np.diff(term, prepend=-1))  # of each term's postings
    n_docs = np.diff(np.append(first, len(term)))
    in_block = (np.arange(len(term)) - np.repeat(first, n_docs)) % BLOCK
    gaps = np.where(in_block == 0, doc, np.diff(doc, prepend=0))
    data, ends = pack_numbers(np.stack([gaps, counts], axis=1).ravel())
    begins = np.flatnonzero(in_block == 0)
    stops = np.append(begins[1:], len(term))
    lengths = lengths[order].astype("<i4")
    per_term = -(-n_docs // BLOCK)
    data_ends = ends[2 * np.cumsum(n_docs) - 1]
    base = np.repeat(np.append(0, data_ends[:-1]), per_term)
    # documents are numbered by length: the first of a block is its shortest
    blocks = np.stack([doc[stops - 1], np.maximum.reduceat(counts, begins), lengths[doc[begins]],
                       ends[2 * stops - 1] - base], axis=1).astype("<i4")
    shard = int.from_bytes(os.urandom(7))
    yield pa.RecordBatch.from_pydict({
        "shard": [shard], "term": pa.array([None], pa.string()), "n_docs": [len(order)],
        "n_terms": [int(lengths.sum(dtype=np.int64))], "postings": [lengths.tobytes()],
        "blocks": [doc_ids[order].tobytes()]})
    binary = lambda raw, stops: pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(stops), [None, pa.py_buffer(np.append(0, stops)), pa.py_buffer(raw)])
    table = pa.table({
        "shard": np.full(len(first), shard), "term": terms.dictionary, "n_docs": n_docs,
        "n_terms": pa.nulls(len(first), pa.int64()), "postings": binary(data, data_ends),
        "blocks": binary(np.ascontiguousarray(blocks), 16 * np.cumsum(per_term))})
    names = table.schema.names
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    yield from table.cast(pa.schema(list(zip(names, kinds)))).to_batches(max_chunksize=50_000)


def build_index(docs: DataFrame) -> DataFrame:
    """Index documents (doc_id, text; other columns are ignored) and return the stored index."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, n = [], [], 0, 0
        for batch in batches:
            starts, at = string_parts(batch.column(1))[1], 0
            own_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            while at < len(batch):
                room = starts[at] + SHARD_BYTES - size
                to = max(at + 1, int(np.searchsorted(starts, room, side="right")) - 1)
                to = min(to, len(batch), at + SHARD_DOCS - n)
                ids.append(own_ids[at:to])
                texts.append(batch.column(1)[at:to])
                size, n, at = size + int(starts[to] - starts[at]), n + to - at, to
                if size >= SHARD_BYTES or n >= SHARD_DOCS or at < len(batch):
                    yield from _shard(np.concatenate(ids), pa.concat_arrays(texts))
                    ids, texts, size, n = [], [], 0, 0
        if ids:
            yield from _shard(np.concatenate(ids), pa.concat_arrays(texts))

    return store(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                 .mapInArrow(build, INDEX), "text-index")


class _Term:
    """A query term's postings in a shard; scores here are those of weight 1."""

    def __init__(self, postings: bytes, blocks: bytes, spread: np.ndarray, score):
        self.data = np.frombuffer(postings, np.uint8)
        last, most, shortest, self.ends = np.frombuffer(blocks, "<i4").reshape(-1, 4).T
        self.last, self.bounds = last, score(most.astype(np.int64), spread(shortest.astype(np.int64)))
        self.most = int(self.bounds.max())
        self.known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def read(self, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term counts of the blocks from first to stop; they are unpacked once."""
        if (first, stop) not in self.known:
            self.known[first, stop] = self._unpack(first, stop)
        return self.known[first, stop]

    def _unpack(self, first: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        start = self.ends[first - 1] if first else 0
        gaps, counts = unpack_numbers(self.data[start:self.ends[stop - 1]]).reshape(-1, 2).T
        # a block's first gap is its document itself
        so_far = np.cumsum(gaps)
        begins = np.arange(0, len(gaps), BLOCK)
        return so_far - np.repeat(so_far[begins] - gaps[begins], BLOCK)[:len(gaps)], counts


class ShardSearch:
    """Search of one shard: lengths of its documents, their ids, and its rows of the queries' terms."""

    def __init__(self, lengths: np.ndarray, doc_ids: np.ndarray, n_all: int, terms_all: int):
        self.doc_ids, self.n_ranges = doc_ids, -(-len(doc_ids) // RANGE)
        self.spread = lambda n: 25 + 75 * n * n_all // terms_all
        self.spreads = self.spread(lengths.astype(np.int64))
        self.terms: list[_Term] = []
        self.range_bounds: list[np.ndarray] = []

    @staticmethod
    def score(count: np.ndarray, spread: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * count // (1000 * count + 8 * spread)

    def add(self, postings: bytes, blocks: bytes) -> None:
        term = _Term(postings, blocks, self.spread, self.score)
        self.terms.append(term)
        # a block may reach from the range after the last block's end to that of its own end
        first = np.append(0, term.last[:-1] + 1) // RANGE
        bounds = np.zeros(self.n_ranges, np.int64)
        spans = term.last // RANGE - first + 1
        np.maximum.at(bounds, gather_runs(np.arange(self.n_ranges), first, spans), np.repeat(term.bounds, spans))
        self.range_bounds.append(bounds)

    def top(self, query: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for (term, weight) pairs, best first."""
        query = sorted(query, key=lambda q: self.terms[q[0]].most * q[1])
        bounds = np.cumsum([self.terms[t].most * w for t, w in query])
        ranges = sum(self.range_bounds[t] * w for t, w in query)
        ids, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for at in np.argsort(-ranges, kind="stable"):
            if ranges[at] < least:
                break
            docs, found = self._range(query, bounds, int(at), least)
            ids, scores = np.append(ids, self.doc_ids[docs]), np.append(scores, found)
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                least = int(scores[-1])
        return ids, scores

    def _range(self, query: list[tuple[int, int]], bounds: np.ndarray, at: int, least: int):
        """Documents of a range with a score of at least least, and perhaps others."""
        low, high = at * RANGE, (at + 1) * RANGE
        essential = int(np.searchsorted(bounds, least))
        sums = np.zeros(RANGE, np.int64)
        for t, weight in query[essential:]:
            term = self.terms[t]
            first, last = np.searchsorted(term.last, [low, high - 1])
            if first == len(term.last):
                continue
            docs, counts = term.read(int(first), int(min(last + 1, len(term.last))))
            own = slice(*np.searchsorted(docs, [low, high]))
            sums[docs[own] - low] += weight * self.score(counts[own], self.spreads[docs[own]])
        docs = np.flatnonzero(sums) + low
        sums = sums[docs - low]
        for i in range(essential - 1, -1, -1):
            (t, weight), rest = query[i], bounds[i - 1] if i else 0
            term = self.terms[t]
            keep = sums + bounds[i] >= least
            docs, sums = docs[keep], sums[keep]
            block = np.searchsorted(term.last, docs)
            inside = block < len(term.last)
            bound = np.where(inside, weight * term.bounds[np.minimum(block, len(term.last) - 1)], 0)
            keep = sums + bound + rest >= least
            docs, sums, block = docs[keep], sums[keep], block[keep]
            for b in np.unique(block[block < len(term.last)]).tolist():
                in_block, counts = term.read(b, b + 1)
                own = np.flatnonzero(block == b)
                place = np.minimum(np.searchsorted(in_block, docs[own]), len(in_block) - 1)
                hit = in_block[place] == docs[own]
                own, place = own[hit], place[hit]
                sums[own] += weight * self.score(counts[place], self.spreads[docs[own]])
        return docs, sums


def _query_terms(queries: DataFrame) -> DataFrame:
    """(query, term, repeats) of every query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, first = split_terms(batch.column(1))
            rows = np.repeat(np.arange(len(batch)), np.diff(first))
            yield pa.RecordBatch.from_pydict({
                "query": batch.column(0).take(pa.array(rows)), "term": terms.cast(pa.string())})

    return queries.select("query", F.col("text").cast("string")).mapInArrow(split, "query long, term string") \
        .groupBy("query", "term").agg(F.count("*").alias("repeats"))


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents of every query: query_id, rank (from 1), doc_id, score.

    index comes from build_index, queries needs query_id and text.
    """
    none = index.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score long")
    asked = store(queries.select("query_id", "text").distinct()
                  .withColumn("query", F.monotonically_increasing_id()), "queries")
    n_blocks = -(-asked.count() // QUERY_BLOCK)
    shards = index.filter("term is null")
    n_all, terms_all = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    if not n_blocks or not n_all:
        return none
    terms = store(_query_terms(asked), "query-terms")
    size = terms.agg(F.sum(F.octet_length("term") + 32)).first()[0] or 0
    few = F.broadcast if size <= BROADCAST_BYTES else lambda table: table

    df = index.join(few(terms.select("term").distinct()), "term").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.ln((2.0 * n_all + 2) / (2.0 * F.col("df") + 1)))
    asks = store(terms.join(df, "term").withColumn("block", F.pmod(F.hash("query"), F.lit(n_blocks)))
                 .groupBy("block", "term").agg(F.collect_list(F.struct(
                     "query", (weight * F.col("repeats")).alias("weight"))).alias("asked")), "query-weights")
    rows = index.join(few(asks), "term").select("shard", "block", "postings", "blocks", "asked").unionByName(
        shards.select("shard", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
                      "postings", "blocks"), allowMissingColumns=True)

    def find(part: pa.Table) -> pa.Table:
        head = part.filter(part["asked"].is_null())
        part = part.filter(part["asked"].is_valid())
        shard = ShardSearch(np.frombuffer(head["postings"][0].as_py(), "<i4"),
                            np.frombuffer(head["blocks"][0].as_py(), np.int64), n_all, terms_all)
        asked: dict[int, list[tuple[int, int]]] = {}
        for i, (postings, blocks, own) in enumerate(zip(*(part[c].to_pylist() for c in
                                                          ("postings", "blocks", "asked")))):
            shard.add(postings, blocks)
            for one in own:
                asked.setdefault(one["query"], []).append((i, one["weight"]))
        found = {query: shard.top(own, k) for query, own in asked.items()}
        counts = [len(ids) for ids, _ in found.values()]
        joined = lambda i: np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found.values())])
        return pa.table({"query": pa.array(np.repeat(np.array([*found], np.int64), counts)),
                         "doc_id": joined(0), "score": joined(1)})

    hits = rows.groupBy("shard", "block").applyInArrow(find, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return best.join(asked.select("query", "query_id"), "query").select(
        "query_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")
