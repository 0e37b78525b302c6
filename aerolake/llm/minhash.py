"""Shingle sets and one-permutation MinHash signatures with optimal densification.

See Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolake.llm.batches import (
    GOLDEN_GAMMA,
    find_words,
    flatten_bytes,
    hash_ngrams,
    hash_words,
    mix64,
)

_BIN_BITS = 8
BINS = 1 << _BIN_BITS

# Pseudorandom probe sequence for each bin, used for densification and shared by all texts.
_PROBES = (
    mix64(np.arange(1, BINS * BINS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    .reshape(BINS, BINS)
    .argsort(axis=1)
    .astype(np.uint8)
)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit word shingle hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words is a single shingle; one with no words has none.
    """
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    words = find_words(data, offsets)
    word_hashes = hash_words(data, words)
    shingles = hash_ngrams(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.firsts.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            )
        else:
            hashes = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
    return shingle_sets


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Return a MinHash signature of ``BINS`` values for each shingle set.

    Two signatures match in a bin with probability equal to the sets' Jaccard similarity. Each
    shingle is hashed once into one bin, which keeps its minimum hash. An empty bin copies the first
    non-empty bin in its probe sequence. An empty set gives an all-zero signature.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    flat_bins = np.repeat(np.arange(len(sets)) * BINS, sizes)
    flat_bins += (shingles >> (64 - _BIN_BITS)).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    signatures = np.zeros(len(sets) * BINS, np.uint64)
    filled = np.zeros(len(sets) * BINS, bool)
    signatures[flat_bins[min_indices]], filled[flat_bins[min_indices]] = (
        shingles[min_indices],
        True,
    )

    empty = np.flatnonzero(~filled & np.repeat(sizes > 0, BINS))
    num_probed = 0
    while empty.size:
        bins = empty % BINS
        candidates = (empty - bins)[:, None] + _PROBES[
            bins, num_probed : 2 * num_probed + 2
        ]
        source_bins = candidates[
            np.arange(len(empty)), filled[candidates].argmax(axis=1)
        ]
        found = filled[source_bins]
        signatures[empty[found]] = signatures[source_bins[found]]
        empty = empty[~found]
        num_probed = 2 * num_probed + 2
    return signatures.reshape(-1, BINS)


def choose_band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate within the limit at ``similarity``."""
    widths = range(1, BINS + 1)
    valid_widths = [
        w for w in widths if (1 - similarity**w) ** (BINS // w) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


def compute_band_buckets(signatures: np.ndarray, width: int) -> np.ndarray:
    """Hash each signature into one 64-bit LSH bucket per band of ``width`` bins."""
    salted = mix64(signatures + np.arange(BINS, dtype=np.uint64) * GOLDEN_GAMMA)[
        :, : BINS // width * width
    ]
    return salted.reshape(len(signatures), -1, width).sum(axis=2).view(np.int64)
