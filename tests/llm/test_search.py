"""Ranked search against scores of all documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from featurekit.llm import queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, asked, k=10):
    """(query, rank, document, score) from the scores of all documents."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    counts = [(doc_id, c, c.total()) for doc_id, c in counts if c]
    n_all, total = len(counts), sum(n for _, _, n in counts)
    df = Counter(term for _, c, _ in counts for term in c)
    found = []
    for query, text in asked:
        scores = []
        for doc_id, c, n in counts:
            m = 100 - 75 + 75 * n * n_all // total
            score = sum(math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score:
                scores.append((-score, doc_id is None, doc_id, score))
        found += [(query, rank, s[2], s[3]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return found


def _corpus(n, seed):
    # made-up texts: few words very common, one text in ten many times repeated, lengths from none to hundreds
    rng = np.random.default_rng(seed)
    words = np.array(["the", "Of", "É1"] + [f"w{i}" for i in range(400)])
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, int(rng.pareto(1) * 15) % 700, p=weights / weights.sum())) for _ in range(n)]
    return [(i, texts[0] + " same" if i % 10 == 3 else t) for i, t in enumerate(texts)]


def test_best_documents_against_all_scores(spark, monkeypatch, scratch):
    docs = _corpus(3000, 1) + [(5000, None), (5001, "?! .. "), (5002, "THE the w9"), (5002, "THE the w9")]
    asked = [(1, "The of w7, w7 w250"), (2, "same"), (3, "unknown words"), (4, None), (5, "w399 the"),
             (6, docs[17][1]), (7, " ".join(f"w{i}" for i in range(0, 400, 7))), (None, "w1")]
    spark.createDataFrame(docs, "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(asked, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = queries.lexical_search(spark, scratch).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([tuple(r) for r in rows], key=key) == sorted(_plain(docs, asked), key=key)


def test_blocks_and_ranges_keep_the_best(monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 4)
    monkeypatch.setattr(search, "RANGE", 16)
    docs = _corpus(900, 2)
    head, *parts = search._shard(np.arange(900), pa.array([t for _, t in docs]))
    n_all, total = head["n_docs"][0].as_py(), head["n_terms"][0].as_py()
    table = pa.Table.from_batches(parts).to_pylist()
    shard = search.ShardSearch(np.frombuffer(head["postings"][0].as_py(), "<i4"),
                               np.frombuffer(head["blocks"][0].as_py(), np.int64), n_all, total)
    for row in table:
        shard.add(row["postings"], row["blocks"])
    place = {row["term"]: i for i, row in enumerate(table)}
    weight = {row["term"]: math.floor(1000 * math.log((2 * n_all + 2) / (2 * row["n_docs"] + 1))) for row in table}
    for text in ["the w5 w6 w300", "same of w2", docs[40][1], "the", " ".join(place)]:
        asked = Counter(t for t in _terms(text) if t in place)
        ids, scores = shard.top([(place[t], weight[t] * n) for t, n in asked.items()], 10)
        assert [*zip(ids.tolist(), scores.tolist())] == [r[2:] for r in _plain(docs, [(0, text)])]


def test_a_document_without_id_and_empty_tables(spark):
    schema = "doc_id long, text string, term string"
    docs = spark.createDataFrame([(None, "one", "x"), (9, "one", "y"), (3, "two", None)], schema)
    asked = spark.createDataFrame([(1, "one")], "query_id long, text string")
    rows = search.search(search.build_index(docs), asked).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in rows] == [(1, 9), (2, None)]
    assert search.search(search.build_index(docs.limit(0)), asked).count() == 0
    assert search.search(search.build_index(docs), asked.limit(0)).count() == 0


def test_packed_numbers_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2_097_151, 2_097_152, 2 ** 31])
    data, ends = search.pack_numbers(values)
    assert search.unpack_numbers(data).tolist() == values.tolist() and ends[-1] == len(data)
