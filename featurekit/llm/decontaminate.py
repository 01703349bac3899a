"""Documents that hold benchmark items, exactly or with a few edits.

An item may differ from the document by a share of its length. It is cut into one
piece more than that many edits, so at least one piece of any occurrence is
untouched. All pieces are searched at once with an Aho-Corasick automaton; around
each hit, Myers' bit-parallel algorithm finds the smallest edit distance of the
whole item. Letter case and the amount of white space don't count.

Items are searched in blocks of bounded size, so their number isn't limited.

Defined results: null and empty texts and items match nothing; repeated items and
repeated documents each give their own rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurekit.llm.rows import text_hash
from featurekit.llm.storage import new_folder, read_file, write_file

LEAKS = "doc_id long, text_hash long, item_id long, edits int, item_chars int"


def normalised(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(item: str, n: int) -> list[tuple[int, str]]:
    """An item in n parts of nearly equal length, each with its start."""
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def least_edits(item: str, text: str) -> int:
    """The smallest edit distance between an item and any substring of a text."""
    letters: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(item):
        letters[letter] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits = full, 0, len(item)
    best = edits
    for letter in text:
        same = letters.get(letter, 0)
        diagonal = ((same & up) + up ^ up) | same | down
        rise, fall = down | full & ~(diagonal | up), up & diagonal
        if rise & last:
            edits += 1
        elif fall & last:
            edits -= 1
            best = min(best, edits)
        rise, fall = rise << 1, fall << 1
        up, down = full & (fall | ~(diagonal | rise)), full & rise & diagonal
    return best


class ItemSearch:
    """Finds which of a block of items occur in a text."""

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float):
        import ahocorasick

        self.items = [(item_id, text, int(len(text) * edit_share)) for item_id, text in items if text]
        places = defaultdict(list)
        for i, (_, text, budget) in enumerate(self.items):
            for start, piece in pieces(text, budget + 1):
                places[piece].append((i, start + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item, edits) for each item that occurs within its budget, at its best place."""
        windows = defaultdict(list)
        for end, found in self.automaton.iter(text) if self.items else ():
            for i, piece_end in found:
                budget = self.items[i][2]
                start = end + 1 - piece_end - budget
                stop = start + len(self.items[i][1]) + 2 * budget
                own = windows[i]
                while own and start <= own[-1][1]:  # a later piece may open before earlier windows
                    a, b = own.pop()
                    start, stop = min(a, start), max(b, stop)
                own.append((start, stop))
        out = []
        for i, own in windows.items():
            _, item, budget = self.items[i]
            edits = 0 if item in text else min(
                (least_edits(item, text[max(0, a):max(0, b)]) for a, b in own), default=len(item)) \
                if budget else len(item)
            if edits <= budget:
                out.append((i, edits))
        return out


@lru_cache(maxsize=1)
def _search(path: str, edit_share: float) -> ItemSearch:
    return ItemSearch(json.loads(read_file(path)), edit_share)


def _item_blocks(items: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, normalised(text)))
        size += len(text or "")
        if size >= block_chars:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame, edit_share: float = 0.08,
                      block_chars: int = 2_000_000) -> DataFrame:
    """One row per document (doc_id, text) and item (item_id, text) that occurs in it.

    edit_share is the edits allowed per character of an item; edits is the
    smallest number that turns the item into a passage of the document.
    """
    folder = new_folder(docs.sparkSession, "benchmark-items")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_hash())

    def matches(path: str) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search = _search(path, edit_share)
            for batch in batches:
                rows = []
                for doc_id, text, key in zip(*(c.to_pylist() for c in batch.columns)):
                    rows += [(doc_id, key, search.items[i][0], edits, len(search.items[i][1]))
                             for i, edits in search.find(normalised(text))]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.int32()] * 2)],
                        ["doc_id", "text_hash", "item_id", "edits", "item_chars"])

        return texts.mapInArrow(find, LEAKS)

    blocks = _item_blocks(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")),
                          block_chars)
    return reduce(DataFrame.union, [
        matches(write_file(folder, "items", ".json", json.dumps(block).encode())) for block in blocks])
