from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest

from featurekit.llm import packing, wavelet
from featurekit.llm.encoding import TokenEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, start string"
# made-up texts: empty, missing, white space of all kinds, one very long word, repeated rows
ODD = [(3, "a  b\n\nc", "x"), (1, None, None), (2, "", None), (None, "no id", "y"), (5, "é\xa0 ?!\t", "z"),
       (4, "x" * 5000, None), (7, "word, word. " * 1500, None), (7, "word, word. " * 1500, None)]


@lru_cache
def _tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def _ids(text, end):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end]


def test_chunks_give_the_tokenizers_own_ids():
    rng = np.random.default_rng(1)
    parts = ["a", "the", " ", "  ", "\n", "\t", ".", ",", "'s", " \n", "\xa0", "é", "²", "!", "_", "\x1c", "中",
             "<|endoftext|>", " \u2003", "\u3000"]
    texts = ["".join(rng.choice(parts, rng.integers(12))) for _ in range(3000)]
    found = TokenEncoder(default_tokenizer()).encode(pa.array(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [_ids(t, 0)[:-1] for t in texts]


def test_token_shards_round_trip(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    shards = wavelet.write_token_shards(docs, default_tokenizer(), shard_tokens=3000)
    rows = sorted(wavelet.read_token_shards(shards).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 4, 5, 7, 7]
    texts, start = {d: t for d, t, _ in ODD}, 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, _ids(texts[row.doc_id], 0))
        start += len(ids)


def test_token_shards_of_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert wavelet.read_token_shards(wavelet.write_token_shards(docs, default_tokenizer())).count() == 0


@pytest.mark.parametrize("n", [0, 1, 511, 512, 1300])
def test_wavelet_matrix_against_plain_lists(n):
    values = np.random.default_rng(n).integers(0, 40, n).astype("<u4")
    matrix = wavelet.WaveletMatrix.build(values)
    assert matrix.values().tolist() == values.tolist()
    for i in range(0, n, 97):
        value = int(values[i])
        places = np.flatnonzero(values == value)
        assert matrix.access(i) == value
        assert matrix.count(value) == len(places)
        assert matrix.count(value, i // 2, i) == int((values[i // 2:i] == value).sum())
        assert [matrix.select(value, k) for k in range(len(places))] == places.tolist()
    assert matrix.count(1000) == 0


def test_closest_fill_against_all_subsets():
    rng = np.random.default_rng(2)
    for _ in range(100):
        counts = {int(n): int(c) for n, c in zip(rng.integers(1, 30, 4), rng.integers(1, 4, 4))}
        capacity, totals = int(rng.integers(1, 60)), {0}
        for n, c in counts.items():
            totals = {t + n * k for t in totals for k in range(c + 1)}
        taken = packing.closest_fill(counts, capacity)
        assert all(k <= counts[n] for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(t for t in totals if t <= capacity)


def test_packed_pieces_cover_every_document_once(spark):
    docs = spark.createDataFrame(ODD, SCHEMA).coalesce(1)
    rows = packing.pack_documents(docs, default_tokenizer(), capacity=512, window=4).collect()
    sequences, documents = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length > 0
        sequences[r.sequence_id] = r.offset + r.length
        documents.setdefault(r.doc_id, []).append((r.start, r.ids))
    assert max(sequences.values()) <= 512
    texts = {d: t for d, t, _ in ODD}
    for doc_id, pieces in documents.items():
        whole = np.array(_ids(texts[doc_id], 1), "<u4").tobytes()
        copies = 2 if doc_id == 7 else 1
        assert sorted(pieces) == sorted([(s, whole[4 * s:4 * s + len(i)]) for s, i in pieces])
        assert sum(len(i) for _, i in pieces) == copies * len(whole)
    assert packing.pack_documents(docs.limit(0), default_tokenizer()).count() == 0
