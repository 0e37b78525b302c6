"""Similarity digests built from statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each byte window is ranked
by how rare its entropy is in prose. A window becomes a feature if it is the rarest in enough of its
neighbourhoods, so selection depends on local context rather than position. Features are inserted
into a sequence of small Bloom filters in text order, and digests are compared by their bit overlap
in excess of chance. A digest is about a seventh the size of its text. No shuffle is required.
"""

from base64 import b64decode, b64encode
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    uint64_windows,
    map_chunks,
    mix64,
    counts_to_offsets,
    ragged_indices,
    sliding_minimum,
    translate,
)
from aerolake.llm.frames import text_or_empty

WINDOW = 32
MIN_VOTES = 8
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
_ADDRESS_BITS = 11
FILTER_BITS = 1 << _ADDRESS_BITS

# Window entropy in bits per byte: the typical value for prose, and the threshold below which a
# window is treated as filler, such as a horizontal rule.
_USUAL_ENTROPY, _FILLER_ENTROPY = 3.6, 1.5

# Small enough for a chunk to stay in the CPU cache across repeated passes.
_CHUNK_BYTES = 128 << 10

# A byte value that occurs c times in a window adds c * log2(c), scaled by 4, to the window's
# redundancy score. The window's entropy is log2(WINDOW) - redundancy / (4 * WINDOW).
REDUNDANCY_SCORES = np.rint(
    [4 * count * np.log2(max(count, 1)) for count in range(WINDOW + 1)]
).astype(int)
_REDUNDANCY_DELTAS = (
    np.diff(REDUNDANCY_SCORES).astype(np.uint8).tobytes().ljust(256, b"\0")
)


def _rank_by_rarity() -> np.ndarray:
    entropy = np.log2(WINDOW) - np.arange(REDUNDANCY_SCORES[-1] + 1) / (4 * WINDOW)
    rarity = np.where(
        entropy < _FILLER_ENTROPY, entropy - 8, np.abs(entropy - _USUAL_ENTROPY)
    )
    return np.argsort(np.argsort(-rarity, kind="stable"))


# Window rank indexed by redundancy score. Rank 0 is the most improbable.
RANKS = _rank_by_rarity()


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the Base64 ``fingerprint`` of ``text`` for each row.

    Identical texts have identical fingerprints, and null or empty text has an empty fingerprint. A
    text shorter than one window is a single feature, and long texts are never truncated. Rows are
    processed independently, so null and duplicate ids pass through and empty input gives empty
    output. Other columns are dropped.
    """
    return compare_texts(documents, [])


def compare_texts(
    df: DataFrame,
    other_cols: Sequence[str],
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Fingerprint ``text`` and ``other_cols``, and score each column's similarity to ``text``.

    Returns the passthrough columns, ``fingerprint``, and ``<col>_fingerprint`` and ``near_<col>``
    for each of ``other_cols``. Edge cases are handled as in ``fingerprint_documents``.
    """

    def compare_chunk(chunk: pa.RecordBatch) -> list:
        texts = [
            chunk[name].cast(pa.large_binary()).to_pylist()
            for name in ("text", *other_cols)
        ]
        distinct_texts = list(
            dict.fromkeys(text for column in texts for text in column)
        )
        digest_by_text = dict(zip(distinct_texts, compute_digests(distinct_texts)))
        base_digests, *rest = [
            [digest_by_text[text] for text in column] for column in texts
        ]
        columns = [*chunk.select(passthrough_cols).columns, base_digests]
        for other_digests in rest:
            columns += [
                other_digests,
                list(map(digest_likeness, base_digests, other_digests)),
            ]
        return columns

    fields = [f"{name} {dtype}" for name, dtype in df.select(*passthrough_cols).dtypes]
    fields += ["fingerprint string"]
    fields += [f"{name}_fingerprint string, near_{name} double" for name in other_cols]
    texts = df.select(*passthrough_cols, *map(text_or_empty, ("text", *other_cols)))
    return map_chunks(texts, compare_chunk, ", ".join(fields), limit=_CHUNK_BYTES)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Apply ``digest_likeness`` to two fingerprint columns, treating nulls as empty."""

    def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.fill_null("").to_pylist(), right.fill_null("").to_pylist())
        return pa.array([digest_likeness(*pair) for pair in pairs], pa.float64())

    return F.arrow_udf(compare_digests, "double")(one, other)


def compute_digests(texts: Sequence[bytes]) -> list[str]:
    """Return the Base64-encoded similarity digest of each text."""
    # Pad short texts with 0xFF, which never occurs in UTF-8.
    padded = [text and text.ljust(WINDOW, b"\xff") for text in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    if not len(data):
        return [""] * len(texts)
    offsets = counts_to_offsets([len(text) for text in padded])
    starts = select_features(data, offsets)
    lanes = uint64_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, WINDOW, 8):
        hashes = mix64(hashes + lanes[starts + byte_offset] + 1)

    feature_counts = np.diff(np.searchsorted(starts, offsets))
    text_indices, feature_indices = ragged_indices(feature_counts)
    filter_offsets = counts_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_indices = (
        filter_offsets[text_indices] + feature_indices // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[filter_indices, (hashes >> i * _ADDRESS_BITS) & (FILTER_BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [
        b64encode(packed[lo:hi].tobytes()).decode()
        for lo, hi in pairwise(filter_offsets)
    ]


def select_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return feature start offsets. Each text must be empty or at least one window long.

    Each group of ``WINDOW`` consecutive windows votes for its rarest, with ties going to the first.
    Groups that cross a text boundary also vote, so every non-empty text has at least one feature.
    """
    margin, sentinel_rank = WINDOW - 1, len(RANKS)
    pos_bits = (len(data) + margin).bit_length()
    key_type = np.promote_types(
        np.min_scalar_type((sentinel_rank + 1) << pos_bits), np.uint32
    )
    keys = np.full(len(data) + margin, sentinel_rank, key_type)
    keys[margin:-margin] = RANKS.astype(key_type).take(_rolling_redundancy(data))
    keys[(offsets[1:, None] + np.arange(margin)).ravel()] = sentinel_rank
    keys <<= pos_bits
    keys |= np.arange(len(keys), dtype=key_type)

    min_keys = sliding_minimum(keys, WINDOW)
    # A window's votes are consecutive, so only the two ends of a MIN_VOTES run need comparing.
    has_min_votes = min_keys[: 1 - MIN_VOTES] == min_keys[MIN_VOTES - 1 :]
    has_min_votes[1:] &= ~has_min_votes[:-1]
    selected = min_keys[np.flatnonzero(has_min_votes)].astype(np.int64)
    return (
        selected[selected >> pos_bits != sentinel_rank] & ((1 << pos_bits) - 1)
    ) - margin


def _rolling_redundancy(data: np.ndarray) -> np.ndarray:
    """Compute each window's redundancy incrementally from its incoming and outgoing bytes."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        matches = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    deltas = translate(matches_before, _REDUNDANCY_DELTAS).view(np.int8)
    deltas[WINDOW:] -= translate(matches_after, _REDUNDANCY_DELTAS).view(np.int8)[
        :-WINDOW
    ]
    return np.cumsum(deltas, dtype=np.intp)[WINDOW - 1 :]


def digest_likeness(one: str, other: str) -> float:
    """Return the containment score of the smaller digest in the larger, from 0 to 1.

    Each filter of the smaller digest is scored against its best match. The score is the bit overlap
    in excess of chance, normalised by the maximum possible excess, or 0 if within three standard
    deviations of chance. Filters are weighted by their number of set bits. Identical digests score
    1, even if empty; an empty digest scores 0 against any other.
    """
    if one == other:
        return 1.0
    (total, smaller), (_, larger) = sorted(
        [_parse_bloom_filters(one), _parse_bloom_filters(other)]
    )
    weighted_sum = 0.0
    for count, bits in smaller:
        best_score = 0.0
        for other_count, other_bits in larger:
            expected = count * other_count / FILTER_BITS
            variance = (
                expected * (1 - count / FILTER_BITS) * (1 - other_count / FILTER_BITS)
            )
            excess = (bits & other_bits).bit_count() - expected
            if excess > 0 and excess * excess > 9 * variance:
                best_score = max(best_score, excess / (count - expected))
        weighted_sum += count * best_score
    return weighted_sum / total if total else 0.0


def _parse_bloom_filters(digest: str) -> tuple[int, list[tuple[int, int]]]:
    """Return the digest's total popcount and a (popcount, bitset) pair for each Bloom filter."""
    raw, size = b64decode(digest), FILTER_BITS // 8
    filters = [
        int.from_bytes(raw[start : start + size]) for start in range(0, len(raw), size)
    ]
    counts = [bits.bit_count() for bits in filters]
    return sum(counts), list(zip(counts, filters))
