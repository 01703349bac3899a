"""Near copies, repeated passages and benchmark items against brute force on small made-up texts."""

from collections import Counter

import numpy as np

from featurekit.llm import decontaminate, repeats, simhash

SCHEMA = "doc_id long, text string, fingerprint string, words string"


def _texts(seed):
    rng = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(300)])
    passage = " ".join(rng.choice(words, 60))
    texts = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(40)]
    texts += [f"{' '.join(rng.choice(words, 9))} {passage}  {' '.join(rng.choice(words, 9))}" for _ in range(8)]
    texts += [passage + "\n" + passage, texts[0], texts[0], texts[3] + " end", "", None, "  \n", "One two"]
    return [(i if i != 5 else None, t, None, None) for i, t in enumerate(texts)] + [(1, texts[1], None, None)]


def test_near_duplicate_groups_match_all_pairs(spark):
    rows = _texts(1)
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), radius=4).collect()
    prints = simhash.simhash([t for _, t, _, _ in rows], 3)
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if int(prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(d for (d, *_), h in zip(rows, group) if h == g and d is not None)
             for g in set(group) if any(h == g and d is not None for (d, *_), h in zip(rows, group))}
    expected = Counter((d, int(p.astype(np.int64)), least.get(g)) for (d, *_), p, g in zip(rows, prints, group))
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == expected


def test_close_links_connect_what_all_pairs_connect():
    near = np.array([0b0, 0b1, 0b11, 0b111, 0b1111] * 3 + [7 << 40], np.int64)
    links = simhash.close_links(near, near, 1)
    assert len(links) <= 2 * len(near)
    reached = {0}
    for _ in range(9):
        reached |= {int(x) for link in links for x in link if reached & set(map(int, link))}
    assert reached == {0b0, 0b1, 0b11, 0b111, 0b1111}


def test_repeated_passages_match_window_counts(spark, monkeypatch):
    rows, window = _texts(2), 20
    split = [(t or "").split() for _, t, _, _ in rows]
    counts = Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
    expected = Counter()
    for (doc_id, *_), words in zip(rows, split):
        keep = [True] * len(words)
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        expected[doc_id, len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)] += 1
    docs = spark.createDataFrame(rows, SCHEMA)
    for passages in (20_000, 3):  # with 3, a common anchor is spread over several indexes
        monkeypatch.setattr(repeats, "SHARD_PASSAGES", passages)
        assert Counter(map(tuple, repeats.remove_repeats(docs, window).collect())) == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_passages_of_a_common_anchor_are_dealt_into_bounded_groups(spark):
    n, n_parts = 400, 8
    words = spark.range(n).selectExpr(
        "id _row_id", "id _row_text", "0L start", "id passage", "7L anchor", f"{n_parts}L n_parts",
        "id % 10 > 0 once", "binary('') words")
    groups = {}
    for r in repeats._deal(words, 1).collect():
        groups.setdefault((r.shard, r.part, r.sought_part), []).append(r)
    assert max(map(len, groups.values())) < 4 * n / n_parts
    indexed = {k: {r._row_id for r in g if r.home} for k, g in groups.items()}
    met = Counter((r._row_id, other) for k, g in groups.items() for r in g if r.sought for other in indexed[k])
    assert met == Counter((i, other) for i in range(n) if i % 10 for other in range(n))


def _edits(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_least_edits_match_the_plain_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, text = ("".join(rng.choice(list("abc"), n)) for n in (rng.integers(1, 12), rng.integers(0, 20)))
        assert decontaminate.least_edits(item, text) == _edits(item, text)


def test_items_within_their_budget_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog near the old river bank at dawn"
    changed = item.replace("quick", "quack").replace("river", "rivers")
    docs = [(1, f"before {item.upper()}  after"), (2, f"x {changed} y"), (3, item[:40]), (4, None), (None, item),
            (1, "clean text"), (5, "")]
    items = [(7, item), (8, ""), (9, None), (10, "quite another question about something else")]
    for block in (1, 2_000_000):
        found = decontaminate.benchmark_matches(
            spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"), block_chars=block)
        assert {(r.doc_id, r.item_id, r.edits) for r in found.collect()} == {(1, 7, 0), (2, 7, 2), (None, 7, 0)}
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_matches(
        spark.createDataFrame(docs, "doc_id long, text string"), none).count() == 0


def test_edited_items_with_repeated_pieces_are_found():
    rng = np.random.default_rng(6)
    letters = rng.choice(list("abcdefghijklmnop"), 100)
    letters[55:66] = letters[:11]  # of nine pieces, the first and the sixth are equal
    item, changed = "".join(letters), letters.copy()
    changed[[5, 16, 27, 38, 49]] = "z"
    search = decontaminate.ItemSearch([(1, item)], 0.08)
    text = "y" * 150 + "".join(changed) + "y" * 150
    assert search.find(text) == [(0, 5)]
    assert search.find(item[:11] + text) == [(0, 5)]
