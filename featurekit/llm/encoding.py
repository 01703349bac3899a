"""Token ids of whole texts, with one encoding of each distinct chunk.

Tokenizers of the families used here never let a token cross from a non-space
character into white space. A text is so the sequence of its chunks (white space,
then a run of other characters). Arrow finds the distinct chunks of a batch, the
tokenizer encodes those that a worker hasn't met lately, and the ids of the texts
are put together from them by array lookups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space beyond ASCII (Unicode's White_Space property); texts that hold any are one chunk.
RARE_SPACE = (r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Chunks after which a worker forgets those that the last batch didn't hold.
KNOWN_CHUNKS = 1_000_000
#: Bytes of text whose chunks are looked up together, and chunks whose ids are put together at a time.
BATCH_BYTES = 16 << 20
CHUNKS_AT_ONCE = 500_000
#: Chunks that the tokenizer gets as one string.
_TOGETHER = 256


def string_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array, nulls as empty texts, and where each text starts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    starts = np.frombuffer(starts, np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, int)
    data = np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The strings that lie one after another in UTF-8 bytes."""
    return pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(data))


def text_slices(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Slices of about limit bytes of text; a longer text is a slice of its own."""
    _, starts = string_parts(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1)
        yield slice(first, last)
        first = last


def text_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, one after another, and the place of each text's first one."""
    data, starts = string_parts(texts)
    space = _SPACE[data]
    begins = (data == 32) | (data == 10)
    begins[1:] &= ~space[:-1]
    rare = pc.match_substring_regex(pc.fill_null(texts.cast(pa.large_string()), ""), RARE_SPACE)
    for i in np.flatnonzero(rare.to_numpy(zero_copy_only=False)):
        begins[starts[i]:starts[i + 1]] = False
    begins[starts[:-1][starts[:-1] < starts[1:]]] = True
    begins = np.flatnonzero(begins)
    return string_array(data, np.append(begins, len(data))), np.searchsorted(begins, starts)


def gather_runs(values: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """values[first[i]:first[i] + counts[i]] for every i, one after another."""
    ends = np.cumsum(counts)
    n = int(ends[-1]) if len(ends) else 0
    kind = np.int32 if max(n, len(values)) < 1 << 31 else np.int64
    at = np.arange(n, dtype=kind)
    at += np.repeat((first - ends + counts).astype(kind), counts)
    return values[at]


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file; special_as_text: whether special tokens in a text are plain text."""

    def __init__(self, tokenizer_file: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        if not isinstance(self._tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError(f"{tokenizer_file} is not a byte-level BPE tokenizer")
        self._tokenizer.encode_special_tokens = special_as_text
        size = self._tokenizer.get_vocab_size()
        # a byte-level vocabulary writes every byte as one character
        self.n_bytes = np.array([len(self._tokenizer.id_to_token(i) or "") for i in range(size)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4") for x in found]


class _Kept:
    """The ids of kept chunks, one chunk after another."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        self.ids, self.counts, self.first = ids, counts, np.cumsum(counts) - counts

    def take(self, rows: np.ndarray) -> _Kept:
        return _Kept(gather_runs(self.ids, self.first[rows], self.counts[rows]), self.counts[rows])

    def add(self, more: _Kept) -> _Kept:
        return _Kept(np.concatenate([self.ids, more.ids]), np.concatenate([self.counts, more.counts]))


class ChunkIds:
    """The token ids of the chunks that a worker has met lately, by one or more tokenizers.

    A tokenizer has encode, which gives the ids of texts, and n_bytes, the
    number of bytes that each id stands for.
    """

    def __init__(self, *tokenizers):
        self._tokenizers = tokenizers
        self._chunks = pa.array([], pa.large_string())
        self._kept = [_Kept(np.zeros(0, "<u4"), np.zeros(0, int)) for _ in tokenizers]

    def _encode(self, chunks: pa.Array) -> list[_Kept]:
        """Ids of chunks; those whose ends stay ends in a longer text are encoded many at a time."""
        data, starts = string_parts(chunks)
        # white space beyond ASCII has one of these as its last byte but one, if it ends a chunk
        joins = np.isin(data[starts[:-1]], [10, 32]) & ~_SPACE[data[starts[1:] - 1]] \
            & ~np.isin(data[starts[1:] - 2], [0xC2, 0x9A, 0x80, 0x81])
        order = np.argsort(~joins, kind="stable")
        data, starts = string_parts(chunks.take(pa.array(order)))
        n_joined, raw, back = int(joins.sum()), data.tobytes(), np.argsort(order)
        cuts = starts[[*range(0, n_joined, _TOGETHER), *range(n_joined, len(order) + 1)]]
        texts = [raw[a:b].decode() for a, b in zip(cuts[:-1], cuts[1:])]
        found = []
        for tokenizer in self._tokenizers:
            ids = np.concatenate(tokenizer.encode(texts))
            ends = np.searchsorted(np.cumsum(tokenizer.n_bytes[ids]), starts[1:], side="right")
            found.append(_Kept(ids, np.diff(ends, prepend=0)).take(back))
        return found

    def _rows(self, chunks: pa.Array) -> np.ndarray:
        """Where each chunk's ids are kept; new chunks are encoded first."""
        chunks = chunks.dictionary_encode()
        rows = pc.index_in(chunks.dictionary, value_set=self._chunks)
        missing = chunks.dictionary.filter(rows.is_null())
        rows = rows.fill_null(-1).to_numpy().astype(int)
        if len(missing):
            if len(self._chunks) > KNOWN_CHUNKS:
                old = rows[rows >= 0]
                self._chunks, self._kept = self._chunks.take(pa.array(old)), [k.take(old) for k in self._kept]
                rows[rows >= 0] = np.arange(len(old))
            rows[rows < 0] = len(self._chunks) + np.arange(len(missing))
            self._kept = [k.add(new) for k, new in zip(self._kept, self._encode(missing))]
            self._chunks = pa.concat_arrays([self._chunks, missing])
        return rows[chunks.indices.to_numpy()]

    def ids(self, texts: pa.Array) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """For some texts at a time and each tokenizer: all ids, and the place of each text's first one."""
        chunks, first = text_chunks(texts)
        rows, at = self._rows(chunks) if len(chunks) else np.zeros(0, int), 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(first, first[at] + CHUNKS_AT_ONCE, side="right")) - 1)
            part, found = rows[first[at]:first[to]], []
            for kept in self._kept:
                counts = kept.counts[part]
                found.append((gather_runs(kept.ids, kept.first[part], counts),
                              np.append(0, np.cumsum(counts))[first[at:to + 1] - first[at]]))
            yield found
            at = to


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit token ids, as the tokenizer file alone gives them."""

    def __init__(self, tokenizer_file: str):
        self._known = ChunkIds(ByteLevelTokenizer(tokenizer_file))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text is empty."""
        for part in text_slices(texts):
            for (ids, first), in self._known.ids(texts[part]):
                data, first = ids.tobytes(), (first * 4).tolist()
                for a, b in zip(first[:-1], first[1:]):
                    yield data[a:b]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TokenEncoder:
    """This worker's encoder for a tokenizer file."""
    return TokenEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
