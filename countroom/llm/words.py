"""Tokenize and dictionary-encode text batches, so downstream work runs once per distinct word."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from countroom.llm.arrays import GOLDEN, sizes_to_bounds, segment_ids, mix64

# Sets of ASCII word separators. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NON_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

_LOWER_CASE_TABLE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, stored in flat arrays."""

    vocabulary: pa.Array  # distinct words
    codes: np.ndarray  # vocabulary index of each word
    bounds: np.ndarray  # the words of text i are codes[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # byte offset of each word in the concatenated texts
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            self.vocabulary.cast(pa.large_binary()).to_pylist(),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def split_words(texts: pa.Array, separators: bytes, fold_case: bool = True) -> Words:
    """Split each text into words, defined as maximal runs of characters not in ``separators``.

    If ``fold_case`` is true, ASCII letters are lowercased.
    """
    data, text_bounds = concat_utf8(texts)
    is_separator = byte_mask(data, separators)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_separator[1:], is_separator[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    is_word = ~is_separator[run_bounds[:-1]]
    starts = run_bounds[:-1][is_word]
    ends = run_bounds[1:][is_word]

    word_bytes = data.translate(_LOWER_CASE_TABLE if fold_case else None, separators)
    buffers = sizes_to_bounds(ends - starts), word_bytes
    words = pa.LargeStringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds, starts, ends)


def hash_char_ngrams(
    vocabulary: pa.Array, orders: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of all words and the vocabulary index for each hash.

    Words are lowercased and padded with a space on each side. Runs of characters other than
    letters and combining marks collapse to one space. Space unigrams are excluded.
    """
    code_points, word_ids = _letter_code_points(vocabulary)
    orders = set(orders)
    ngram_hashes, ngram_word_ids = [], []
    rolling_hash = np.ones(len(code_points) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        rolling_hash = rolling_hash[:-1] * GOLDEN + code_points[order - 1 :]
        if order in orders:
            start_word_ids = word_ids[: len(rolling_hash)]
            is_valid = (
                start_word_ids == word_ids[order - 1 :]
                if order > 1
                else code_points != ord(" ")
            )
            ngram_hashes.append(rolling_hash[is_valid])
            ngram_word_ids.append(start_word_ids[is_valid])
    return mix64(np.concatenate(ngram_hashes)), np.concatenate(ngram_word_ids)


def hash_prefixes(
    vocabulary: pa.Array, lengths: range
) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_char_ngrams`, but hash only prefixes, which may include the trailing space."""
    code_points, word_ids = _letter_code_points(vocabulary)
    is_space = code_points == ord(" ")
    starts = np.flatnonzero(is_space[:-1] & ~is_space[1:]) + 1
    prefix_hashes = []
    prefix_word_ids = []
    rolling_hash = np.ones(len(starts), np.uint64)
    for length in range(1, lengths.stop):
        rolling_hash = rolling_hash * GOLDEN + code_points[starts + length - 1]
        if length in lengths:
            prefix_hashes.append(rolling_hash)
            prefix_word_ids.append(word_ids[starts])
        can_extend = ~is_space[starts + length - 1]
        starts = starts[can_extend]
        rolling_hash = rolling_hash[can_extend]
    return mix64(np.concatenate(prefix_hashes)), np.concatenate(prefix_word_ids)


def _letter_code_points(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\p{L}\p{M}]+", " "
    )
    padded = " " + "  ".join(normalized.to_pylist()) + " " if len(normalized) else ""
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return code_points, segment_ids(
        sizes_to_bounds(pc.utf8_length(normalized).to_numpy() + 2)
    )
