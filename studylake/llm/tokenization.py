"""Batch-encode texts to token IDs using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from studylake.llm.arrays import (
    find,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    argsort_hashes,
)
from studylake.llm.text import Words, decode_texts, is_space, to_utf8_bytes

_PUNCTUATION = b".,;:!?#$%&*"
_MAX_CACHED_IDS = 16 << 20
_WORDS_PER_CALL = 4096
_PROBE_TEXT = (
    "It's  a Test,\tof\n\nwords.!! x#$%&*y; é ́Σ: 12.5?a\r\n'll <|endoftext|>. end "
)


def _pretokenize(texts: pa.Array) -> Words:
    """Split texts on whitespace and before punctuation that follows an ASCII letter."""
    data, bounds = to_utf8_bytes(texts)
    candidates = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] < ord("A"))) + 1
    preceding = data[candidates - 1] | 0x20
    splits = candidates[
        np.isin(data[candidates], list(_PUNCTUATION))
        & (preceding >= ord("a"))
        & (preceding <= ord("z"))
    ]
    return Words.of_runs(data, bounds, ~is_space(data), splits)


class Encoder:
    """Encodes texts without adding special tokens.

    Many tokenizers encode each word independently and discard whitespace. If a probe text confirms this, each distinct
    word is encoded once and cached, which is many times faster. Otherwise, texts are encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._forget()
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT + added_tokens])
        self.by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and their per-text offsets. Null texts produce no tokens."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in decode_texts(texts)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + 4 * len(self._hashes) > _MAX_CACHED_IDS:
            self._forget()
        words = _pretokenize(texts)
        order = argsort_hashes(words.hashes)
        runs = run_offsets(words.hashes[order])
        unique_idx = order[runs[:-1]]
        self._learn(words, unique_idx[~find(self._hashes, words.hashes[unique_idx])[1]])
        cache_idx = np.searchsorted(self._hashes, words.hashes[unique_idx])
        inverse = np.empty(len(order), np.int64)
        inverse[order] = offsets_to_parent_indices(runs)
        lengths = self._lengths[cache_idx][inverse]
        return (
            self._ids[ranges(self._starts[cache_idx][inverse], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self._starts, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _learn(self, words: Words, uncached_idx: np.ndarray) -> None:
        """Encode and cache the words at ``uncached_idx``, which must be ordered by word hash."""
        data = words.data.tobytes()
        ids = [self._ids]
        lengths = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(uncached_idx), _WORDS_PER_CALL):
            batch = uncached_idx[batch_start : batch_start + _WORDS_PER_CALL]
            spans = zip(words.starts[batch].tolist(), words.ends[batch].tolist())
            texts = [data[start:end].decode(errors="replace") for start, end in spans]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        lengths = np.concatenate(lengths)
        insert_idx = np.searchsorted(self._hashes, words.hashes[uncached_idx])
        self._hashes = np.insert(self._hashes, insert_idx, words.hashes[uncached_idx])
        self._starts = np.insert(
            self._starts, insert_idx, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_idx, lengths)
        self._ids = np.concatenate(ids)


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """Return the process-wide encoder for a tokenizer file's contents. Its word cache is reused across tasks."""
    return Encoder(tokenizer_json)
