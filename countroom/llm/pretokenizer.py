r"""Pre-tokenize batches of text into the pieces that byte-level BPE encodes separately.

The pieces are the matches of `SPLIT_PATTERN`. Boundaries are computed from the classes of adjacent
characters, which is several times faster than running the regex. Letters and numbers follow
Arrow's Unicode tables, and ``\s`` is the Unicode White_Space property.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countroom.llm.words import concat_utf8

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contraction suffixes in SPLIT_PATTERN, without the apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    data = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
    characters = _split_at_offsets(data, _character_starts(data)).cast(
        pa.large_string()
    )
    class_masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
    }
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, mask in class_masks.items():
        class_table[code_points[mask.to_numpy(zero_copy_only=False)]] = char_class
    return class_table


def split_pieces(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 pieces of ``texts`` in order, and the bounds of each text's pieces."""
    data, byte_bounds = concat_utf8(texts)
    char_offsets = _character_starts(data)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    char_classes = class_table.take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(char_offsets, byte_bounds)] = True

    is_piece_start = is_text_start.copy()
    is_piece_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run that precedes non-whitespace. If it is a
    # space, it becomes the prefix of the next piece.
    is_space = char_classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_piece_start[last_space] = True
    is_piece_start[last_space[code_points[last_space] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_text_start[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_piece_start[positions + 1] = False
        is_piece_start[positions + 1 + len(suffix)] = True

    piece_offsets = char_offsets[is_piece_start]
    return _split_at_offsets(data, piece_offsets), np.searchsorted(
        piece_offsets, byte_bounds
    )


def _character_starts(data: bytes) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by ``len(data)``."""
    return np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)


def _split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
