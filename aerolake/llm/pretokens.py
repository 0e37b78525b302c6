"""Vectorised pre-tokenisation for byte-level BPE, applied to a whole chunk of texts at once.

A pre-token is a run of letters, numbers or other symbols with an optional leading space; a run of
whitespace excluding the character just before the next word; or a contraction.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolake.llm.batches import binary_array, translate

_SIGN, _LETTER, _NUMBER, _SPACE = range(4)

# Suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_ascii_byte(byte: bytes) -> int:
    return _LETTER * byte.isalpha() + _NUMBER * byte.isdigit() + _SPACE * byte.isspace()


_ASCII_CHAR_CLASSES = bytes(_classify_ascii_byte(bytes([code])) for code in range(256))


def mark_pretokens(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of pre-token starts over the UTF-8 bytes, including the end position.

    ``text_offsets`` holds the boundaries between texts, including 0 and ``len(data)``.
    """
    char_classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_whitespace = char_classes == _SPACE
    last_space_idx = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_ascii_space = data[last_space_idx] == 0x20
    is_start[last_space_idx + 1] = ~is_ascii_space
    other_whitespace = np.flatnonzero(~is_ascii_space)
    for _ in range(2):
        # A whitespace character spans up to three bytes, so step back to its leading byte.
        last_space_idx[other_whitespace] -= (
            data[last_space_idx[other_whitespace]] & 0xC0
        ) == 0x80
    is_start[last_space_idx] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each byte belongs to."""
    char_classes = translate(data, _ASCII_CHAR_CLASSES)
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_idx]
    offsets = np.append(np.flatnonzero(non_ascii_bytes >= 0xC0), len(non_ascii_bytes))
    characters = binary_array(non_ascii_bytes, offsets).cast(pa.large_string())
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    non_ascii_classes = np.select(masks, [_LETTER, _NUMBER, _SPACE], _SIGN)
    char_classes[non_ascii_idx] = np.repeat(non_ascii_classes, np.diff(offsets))
    return char_classes
