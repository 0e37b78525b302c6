"""Deobfuscate words disguised by leetspeak, letter spacing or character repetition.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of
candidates, including the original text, and Viterbi decoding selects the lowest-cost candidate
under the channel model and a character language model trained on the whole corpus.
"""

import re
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    Batches,
    binary_array,
    iter_chunks,
    find_runs,
    flatten_bytes,
    map_batches,
    map_chunks,
    counts_to_offsets,
    translate,
)
from aerolake.llm.frames import text_or_empty

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters that separate the letters of a spaced-out word.
SEPARATOR_CHARS = " *-._"

# Channel costs in nats: homoglyph substitution, a literal homoglyph within a word, a word break
# between spaced-out letters, a doubled letter, and a letter repeated three or more times.
_LOOKALIKE = 1.0
_LITERAL_SIGN = 7.0
_WORD_BREAK = 4.0
_DOUBLED = 3.0
_STRETCHED = 2.0

# The model predicts one of 32 symbols from the previous three in the same word. Symbol 0 is any
# non-letter, 1 to 26 are a to z (case-insensitive), and all other alphabets share the last five.
_ORDER, _SYMBOL_BITS = 4, 5
_NUM_SYMBOLS = 1 << _SYMBOL_BITS
_CONTEXT_MASK = _NUM_SYMBOLS ** (_ORDER - 1) - 1
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_SYMBOL_OF_BYTE = bytes(
    27 + code % 32 % 5 if code >= 0x80 else code % 32 * (chr(code) in ascii_letters)
    for code in range(256)
)
_IS_LETTER = bytes(code >= 0x80 or chr(code) in ascii_letters for code in range(256))
_IS_HOMOGLYPH = bytes(chr(code) in HOMOGLYPHS for code in range(256))

_CHAR_RUN_PATTERN = re.compile(r"(.)\1*+", re.IGNORECASE)
_SPAN_CACHE_SIZE = 100_000


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 letter bytes: a to z, and all non-ASCII except common punctuation."""
    is_letter = translate(data, _IS_LETTER).view(bool)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3), (0xF0, 4)):
        is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    return is_letter


class Deobfuscator:
    """A character n-gram language model with a Viterbi decoder."""

    def __init__(self, counts: np.ndarray):
        """Build the model from 4-gram counts using Witten-Bell smoothing."""
        probs = np.full((1, _NUM_SYMBOLS), 1 / _NUM_SYMBOLS)
        for context_length in range(_ORDER):
            freqs = counts.reshape(
                -1, _NUM_SYMBOLS**context_length, _NUM_SYMBOLS
            ).sum(axis=0)
            num_types = np.maximum((freqs > 0).sum(axis=1, keepdims=True), 1)
            backoff = np.tile(probs, (len(freqs) // len(probs), 1))
            probs = (freqs + num_types * backoff) / (
                freqs.sum(axis=1, keepdims=True) + num_types
            )
        self._costs = -np.log(probs).astype(np.float32).ravel()
        self._decoded: dict[bytes, bytes] = {}

    @classmethod
    def fit(cls, documents: DataFrame) -> "Deobfuscator":
        """Fit on every ``text`` in full. The alphabet limits distinct n-grams to about a million."""
        texts = documents.select(text_or_empty())
        partition_counts = map_batches(
            texts, _count_partition_ngrams, "gram int, count long"
        )
        totals = (
            partition_counts.groupBy("gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
        counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()
        return cls(counts)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Replace each suspicious span in the texts with its most likely decoding."""
        data, offsets = flatten_bytes(texts)
        starts, ends = _find_suspicious_spans(data, offsets)
        if len(self._decoded) > _SPAN_CACHE_SIZE:
            self._decoded.clear()
        raw = data.tobytes()
        parts = []
        length_deltas = []
        cursor = 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            span = raw[start:end]
            if span not in self._decoded:
                self._decoded[span] = self.decode(span.decode()).encode()
            parts += [raw[cursor:start], self._decoded[span]]
            length_deltas.append(len(parts[-1]) - len(span))
            cursor = end
        restored = np.frombuffer(b"".join([*parts, raw[cursor:]]), np.uint8)
        new_offsets = (
            offsets + counts_to_offsets(length_deltas)[np.searchsorted(starts, offsets)]
        )
        return binary_array(restored, new_offsets).cast(pa.large_string())

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span. Ties go to the first path found."""
        # Maps each model context to the cost of its best path and that path's backpointer chain.
        paths = {0: (0.0, None)}
        for candidates in [*build_lattice(span), [(" ", 0.0)]]:
            next_paths = {}
            for candidate, channel_cost in candidates:
                for context, (cost, backpointer) in paths.items():
                    model_cost, next_context = self.read(candidate, context)
                    total_cost = cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (candidate, backpointer)
            paths = next_paths
        parts, (_, (_, backpointer)) = [], paths[0]
        while backpointer:
            candidate, backpointer = backpointer
            parts.append(candidate)
        return "".join(reversed(parts))

    def read(self, text: str, context: int = 0) -> tuple[float, int]:
        """Return the model cost of ``text`` given ``context``, in nats, and the updated context."""
        cost = 0.0
        for symbol in text.encode().translate(_SYMBOL_OF_BYTE, _LEAD_BYTES):
            if ngram := context << _SYMBOL_BITS | symbol:
                cost += self._costs.item(ngram)
            context = ngram & _CONTEXT_MASK if symbol else 0
        return cost, context


def deobfuscate_texts(documents: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``text`` for each row. Null text becomes empty."""

    def restore_chunk(chunk: pa.RecordBatch) -> list:
        return [chunk["doc_id"], deobfuscator.restore(chunk["text"])]

    texts = documents.select("doc_id", text_or_empty())
    return map_chunks(texts, restore_chunk, "doc_id long, text string")


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (candidate, channel cost) pairs for each run of the same character."""
    for run in _CHAR_RUN_PATTERN.finditer(span):
        observed, char = run[0], run[1]
        if char in SEPARATOR_CHARS:
            yield [(observed, _WORD_BREAK), ("", 0.0)]
            continue
        candidates = [(observed, _LITERAL_SIGN if char in HOMOGLYPHS else 0.0)]
        substitution_cost = _LOOKALIKE if char in HOMOGLYPHS else 0.0
        repetition_cost = _DOUBLED if len(observed) == 2 else _STRETCHED
        for letter in HOMOGLYPHS.get(char, char):
            for length in range(1, min(len(observed), 2) + 1):
                if cost := substitution_cost + repetition_cost * (
                    length < len(observed)
                ):
                    candidates.append((letter * length, cost))
        yield candidates


def count_ngrams(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each (context, symbol) n-gram in the texts."""
    joined = b" ".join([b" " * _ORDER, *texts.cast(pa.large_binary()).to_pylist(), b""])
    symbols = np.frombuffer(joined.translate(_SYMBOL_OF_BYTE, _LEAD_BYTES), np.uint8)
    ngrams = symbols.astype(np.int32)
    previous = symbols
    in_word = np.roll(symbols, 1) != 0
    for lag in range(1, _ORDER):
        previous = np.roll(previous, 1) * in_word
        ngrams |= previous.astype(np.int32) << _SYMBOL_BITS * lag
    counts = np.bincount(ngrams, minlength=_NUM_SYMBOLS**_ORDER)
    # Ignore consecutive non-letters, which carry no information about words.
    counts[0] = 0
    return counts


def _count_partition_ngrams(batches: Batches) -> Iterator[list]:
    counts = np.zeros(_NUM_SYMBOLS**_ORDER, np.int64)
    for chunk in iter_chunks(batches):
        counts += count_ngrams(chunk["text"])
    yield [np.flatnonzero(counts), counts[counts > 0]]


def _find_suspicious_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return byte ranges of words that contain a homoglyph or tripled letter, or are spaced out."""
    is_letter = letter_mask(data)
    is_homoglyph = _homoglyph_mask(data, offsets)
    starts, ends, word_offsets = find_runs(is_letter | is_homoglyph, offsets)

    def find_containing_words(is_match_start: np.ndarray, length: int) -> np.ndarray:
        positions = np.flatnonzero(is_match_start)
        word_indices = np.searchsorted(starts, positions, side="right") - 1
        return word_indices[positions + length <= ends[word_indices]]

    equal_lag1 = data[1:] == data[:-1]
    equal_lag2 = data[2:] == data[:-2]
    two_byte_repeat = (
        is_letter[:-5] & (data[:-5] >= 0xC0) & equal_lag2[:-3] & equal_lag2[1:-2]
    )
    suspicious = np.zeros(len(starts), bool)
    is_mixed = (is_letter[:-1] & is_homoglyph[1:]) | (is_homoglyph[:-1] & is_letter[1:])
    suspicious[find_containing_words(is_mixed, 2)] = True
    suspicious[
        find_containing_words(is_letter[:-2] & equal_lag1[:-1] & equal_lag1[1:], 3)
    ] = True
    suspicious[
        find_containing_words(two_byte_repeat & equal_lag2[2:-1] & equal_lag2[3:], 6)
    ] = True

    # Merge three or more single characters, each one separator apart, into one span.
    is_single_char = ends - starts == 1 + (data[starts] >= 0xC0)
    joins_previous = np.zeros(len(starts) + 1, bool)
    pairs = np.flatnonzero(
        is_single_char[:-1] & is_single_char[1:] & (starts[1:] - ends[:-1] == 1)
    )
    joins_previous[pairs + 1] = np.isin(
        data[ends[pairs]], list(SEPARATOR_CHARS.encode())
    )
    joins_previous[word_offsets] = False
    joins_previous &= np.roll(joins_previous, 1) | np.roll(joins_previous, -1)
    suspicious |= joins_previous[:-1] | joins_previous[1:]
    return (
        starts[suspicious & ~joins_previous[:-1]],
        ends[suspicious & ~joins_previous[1:]],
    )


def _homoglyph_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of homoglyphs, treating trailing ``!`` and runs like ``$$$`` as punctuation."""
    mask = translate(data, _IS_HOMOGLYPH).view(bool)
    positions = np.flatnonzero(mask & ((data < ord("0")) | (data > ord("9"))))
    remaining = offsets[np.searchsorted(offsets, positions, side="right")] - positions
    first, second, third = (
        data.take(positions + n, mode="clip") * (n < remaining) for n in range(3)
    )
    mask[positions[(first == second) & (first == third)][:, None] + np.arange(3)] = (
        False
    )
    mask[
        positions[(first == ord("!")) & ~np.isin(second, list(ascii_letters.encode()))]
    ] = False
    return mask
