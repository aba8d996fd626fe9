"""Vectorized tokenization and hashing of words and characters. Null texts are always treated as empty."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa

from studylake.llm.arrays import splitmix64, lengths_to_offsets, ranges

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_BASE = 0xD1342543DE82EF95


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' UTF-8 bytes as a ragged array of values and offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.frombuffer(
        "".join(unicodedata.category(c)[0] for c in characters).encode(), "S1"
    )
    lowercase = np.arange(len(categories), dtype=np.uint32)
    letters = np.flatnonzero(categories == b"L")
    lowercase[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return categories, lowercase


@cache
def folding(categories: str) -> np.ndarray:
    """Build a lowercase lookup table. Code points outside the given Unicode categories (e.g. ``L``) map to 0."""
    category_table, lowercase = _unicode_tables()
    return np.where(
        np.isin(category_table, [name.encode() for name in categories]),
        lowercase,
        np.uint32(0),
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' code points as a ragged array of values and offsets."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full content, reading eight bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(data.nbytes + 1, "<u8", padded, strides=1)
    hashes = splitmix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) >> 3
    offsets = ranges(np.ones_like(long_spans), n_tail_blocks) << 3
    remaining = np.repeat(lengths[long_spans], n_tail_blocks) - offsets
    blocks = (
        uint64_view[np.repeat(starts[long_spans], n_tail_blocks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(blocks ^ splitmix64(offsets)), lengths_to_offsets(n_tail_blocks)[:-1]
    )
    return splitmix64(hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    ``bounds`` holds the texts' offsets into ``data``, and ``offsets`` holds their offsets into the word arrays.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_runs(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        mask: np.ndarray,
        splits: np.ndarray | None = None,
    ) -> Words:
        """Build words from runs of true values in ``mask``, with additional word boundaries at ``splits``."""
        prev_in_word = np.insert(mask, 0, False)
        next_in_word = np.append(mask, False)
        is_boundary = ~(prev_in_word & next_in_word)
        is_boundary[bounds] = True
        if splits is not None:
            is_boundary[splits] = True
        starts = np.flatnonzero(next_in_word & is_boundary)
        return cls(
            data,
            bounds,
            starts,
            np.flatnonzero(prev_in_word & is_boundary),
            np.searchsorted(starts, bounds),
        )

    @classmethod
    def split(cls, texts: pa.Array, lower_ascii: bool = False) -> Words:
        """Split texts on ASCII whitespace. Positions are byte offsets."""
        data, bounds = to_utf8_bytes(texts)
        if lower_ascii:
            data = data | (((data >= 65) & (data <= 90)).view(np.uint8) << 5)
        return cls.of_runs(data, bounds, ~is_space(data))

    @classmethod
    def normalized(cls, texts: pa.Array, categories: str = "LMN") -> Words:
        """Tokenize texts into lowercased runs of the given Unicode categories (letters, marks and numbers by default).

        Positions are code point offsets.
        """
        points, bounds = code_points(decode_texts(texts))
        folded = folding(categories)[points]
        return cls.of_runs(folded, bounds, folded > 0)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def phrase_hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit rolling hash of ``length`` words at each start index. Cost is independent of ``length``."""
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(
            self.hashes * _powers(_HASH_BASE, len(self.hashes)), out=prefix_sums[1:]
        )
        return splitmix64(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * _powers(pow(_HASH_BASE, -1, 1 << 64), len(prefix_sums))[starts]
        )

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``size`` words within each text, as a ragged array."""
        counts = np.maximum(self.counts - size + 1, 0)
        return ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)
