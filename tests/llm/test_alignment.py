"""Token alignment against a plain merge of every text by itself."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from featurekit.llm import alignment, queries
from featurekit.llm.encoding import default_tokenizer

PIECES = os.path.join(os.path.dirname(default_tokenizer()), "piece_bpe_32k.model")


def _plain(texts):
    """Groups and links of each text, found token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    a, b, decoder = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=PIECES), ByteLevel()
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(sorted({x for x in a.get_vocab() if len(x) == 1}))}
    assert len(letters) == 256 and decoder
    found = []
    for text in texts:
        groups, links = [], []
        if text:
            ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
            size_a = [len(a.id_to_token(i)) for i in ids_a]
            raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                     else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
            if b"".join(raw_b) == (" " + text).encode():
                end_a, end_b = np.cumsum(size_a).tolist(), np.cumsum([len(x) for x in raw_b]).tolist()
                cuts = sorted(set(end_a) & set(end_b))
                last = 0
                for cut in cuts:
                    own = [[i for i, e in zip(ids, ends) if last < e <= cut]
                           for ids, ends in ((ids_a, end_a), (ids_b, end_b))]
                    groups.append("|".join(",".join(map(str, x)) for x in own))
                    last = cut
                links = [(x, y) for x, ex, sx in zip(ids_a, end_a, size_a)
                         for y, ey, ry in zip(ids_b, end_b, raw_b) if ex > ey - len(ry) and ey > ex - sx]
        found.append((groups, links))
    return found


def _expected(texts):
    found = _plain(texts)
    count = Counter(link for _, links in found for link in links)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    return [(sum(len(g.split("|")[0].split(",")) for g in groups), sum(len(g.split("|")[1].split(",")) for g in groups),
             len(groups), len(links), sum(count[x] == most[x[1]] for x in links),
             sum(count[x] for x in links), ";".join(groups)) for groups, links in found]


def _texts():
    # made-up texts: missing, empty, white space, characters that a model rewrites, special tokens, a long text
    rng = np.random.default_rng(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", ".", " \n", "\xa0", "é", "²", "<s>", "<0x41>",
             "中", "<|endoftext|>", "tion", " un", "happy", "　", "🙂"]
    texts = ["".join(rng.choice(parts, rng.integers(14))) for _ in range(300)]
    return [None, "", " ", "a ▁ b", "a▁b c", "same text", "same text", "happy tioning the " * 700, *texts]


def test_groups_and_counts_against_a_plain_merge(spark, monkeypatch):
    monkeypatch.setattr(alignment, "RUN_TOKENS", 100)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    rows = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokens(docs, default_tokenizer(), PIECES).collect()}
    assert [rows[i] for i in range(len(texts))] == _expected(texts)


def test_report_of_repeated_rows_and_missing_ids(spark, scratch):
    docs = spark.createDataFrame([(None, "one two"), (1, "one two"), (1, "one two"), (2, None)],
                                 "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = sorted(queries.token_alignment(spark, scratch).collect(), key=lambda r: (r.doc_id or 0, r.n_a))
    groups = _expected(["one two"] * 3)[0]
    assert [r.doc_id for r in rows] == [None, 1, 1, 2]
    assert all(r[1:7] == groups[:6] and r.groups_sha256 == hashlib.sha256(groups[6].encode()).hexdigest()
               for r in rows[:3])
    assert rows[3][1:] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_tokens(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = alignment.align_tokens(docs, default_tokenizer(), PIECES).collect()
    assert sorted(tuple(r) for r in rows) == [(i, 0, 0, 0, 0, 0, 0, "") for i in range(len(texts))]
