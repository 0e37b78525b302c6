"""Vectorised text processing over Arrow batches, in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 256

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks for the first 0 to 8 bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Batches = Iterable[pa.RecordBatch]


class WordSpans(NamedTuple):
    """Byte ranges of words. The slice ``firsts[i]:firsts[i + 1]`` selects those in text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply a kernel that maps a partition's batches to column lists matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_chunks(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    column: str = "text",
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel that maps each chunk of rows to a list of columns matching ``schema``."""
    return map_batches(
        df, lambda batches: map(kernel, iter_chunks(batches, column, limit)), schema
    )


def iter_chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Batches:
    """Yield chunks of whole rows with about ``limit`` bytes in the non-null ``column``."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        )
        chunk_starts = np.flatnonzero(
            np.diff(counts_to_offsets(sizes)[:-1] // limit, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their zero-based boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position in its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the maximal runs of true values in a byte mask, split at text boundaries."""
    is_start, is_end = mask.copy(), mask.copy()
    is_start[1:] &= ~mask[:-1]
    is_end[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(mask))]
    is_start[boundaries], is_end[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return WordSpans(
        starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets)
    )


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the spans of words delimited by ASCII whitespace."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_words(data: np.ndarray, words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    windows = uint64_windows(data)
    lengths = words.ends - words.starts
    prefixes = windows[words.starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes - lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    word_indices, block_indices = ragged_indices((lengths[long_words] - 1) // 8)
    word_indices = long_words[word_indices]
    block_offsets = 8 * (block_indices + 1)
    blocks = windows[words.starts[word_indices] + block_offsets]
    blocks &= PREFIX_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
    np.add.at(
        hashes,
        word_indices,
        mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA),
    )
    return hashes


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each n-gram of ``ngram_size`` consecutive hashes, indexed by start position."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, indexed by start position."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
