"""Byte-level BPE encoding and decoding on contiguous rank arrays.

A word is stored as its tokens and the merge rank of each adjacent pair. Each step finds the lowest
rank, merges that pair and updates the two neighbouring ranks. Distinct words in a chunk that have
the same token count are stacked into a matrix and merged in one vectorised step.

Token ids are packed as little-endian unsigned 32-bit integers in a binary column, the format that
training data loaders memory-map. Neither encoding nor decoding requires a shuffle.
"""

import heapq
import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    binary_array,
    flatten_bytes,
    map_chunks,
    counts_to_offsets,
)
from aerolake.llm.frames import text_or_empty
from aerolake.llm.pretokens import mark_pretokens

ID_TYPE = np.dtype("<u4")
# Words are deduplicated per chunk, so larger chunks avoid more repeated merging.
ENCODING_CHUNK_BYTES = 3 << 20

# Scanning ranks is quadratic in word length, so words longer than this use a heap.
_SHORT_WORD_BYTES = 96
_SENTINEL_ID = np.iinfo(ID_TYPE).max


def default_vocabulary() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Pass the path of a vocabulary, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BytePairCodec:
    """Byte-level BPE encoder and decoder, loaded from a ``tokenizers`` JSON file.

    The file is read on construction, and the lookup tables are serialised to executors with each
    task. Special tokens in the input are recognised. No tokens are added, and no truncation or
    padding is applied.
    """

    def __init__(self, path: str | None = None):
        config = json.loads(
            Path(path or default_vocabulary()).read_text(encoding="utf-8")
        )
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        symbols = _byte_symbols()
        merges = config["model"]["merges"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._byte_ids = np.array([vocab[symbol] for symbol in symbols], ID_TYPE)
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], ID_TYPE
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self._special = {
            entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
        }

        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {token_id: token for token, token_id in self._special.items()}
        for token, token_id in vocab.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)
        ]
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and each text's offsets into it."""
        data, offsets = flatten_bytes(texts)
        special_spans = self._find_special(data.tobytes(), offsets)
        is_start = mark_pretokens(
            data, np.concatenate([offsets, special_spans.ravel()])
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        words = binary_array(data, starts).dictionary_encode()
        packed, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        text_offsets = word_offsets[np.searchsorted(starts, offsets)]
        return packed.view(ID_TYPE), text_offsets // ID_TYPE.itemsize

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode token ids to texts. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        tokens = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        data, token_offsets = flatten_bytes(tokens)
        texts = binary_array(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _find_special(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        tokens = sorted(
            (token for token in self._special if token in raw), key=len, reverse=True
        )
        spans = []
        if tokens:
            pattern = re.compile(b"|".join(map(re.escape, tokens)))
            spans = [
                match.span()
                for bounds in pairwise(offsets)
                for match in pattern.finditer(raw, *bounds)
            ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids.

        Ids are buffered at the word's byte offset, since a word never has more tokens than bytes.
        """
        data, offsets = flatten_bytes(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        buffer = np.full(len(data), _SENTINEL_ID, ID_TYPE)
        counts = np.zeros(len(words), np.int64)
        for token, token_id in self._special.items():
            if (index := words.index(token).as_py()) >= 0:
                buffer[starts[index]], counts[index], lengths[index] = token_id, 1, 0
        byte_ids = self._byte_ids[data]
        for word_indices, tokens in self._merge_short(byte_ids, starts, lengths):
            buffer[starts[word_indices, None] + np.arange(tokens.shape[1])] = tokens
            counts[word_indices] = tokens.shape[1]
        for index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            tokens = self._merge_long(
                byte_ids[offsets[index] : offsets[index + 1]].tolist()
            )
            buffer[starts[index] : starts[index] + len(tokens)], counts[index] = (
                tokens,
                len(tokens),
            )
        return binary_array(buffer[buffer != _SENTINEL_ID], counts_to_offsets(counts))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self._pairs.get_indexer(keys.ravel()).astype(ID_TYPE).reshape(keys.shape)

    def _merge_short(
        self, byte_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Yield the indices and fully merged tokens of short words, by descending token count.

        Each merge moves a word to a matrix that is one column narrower. Every row ends in a
        sentinel that never merges and acts as the missing neighbour at both ends of the word.
        """
        max_width = int(lengths[lengths <= _SHORT_WORD_BYTES].max(initial=0))
        words = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_width + 1), ID_TYPE)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens, new_ranks = np.full(
                (2, len(new_words), width + 1), _SENTINEL_ID, ID_TYPE
            )
            new_tokens[:, :-1] = byte_ids[starts[new_words, None] + np.arange(width)]
            new_ranks[:, :-2] = self._ranks(new_tokens[:, :-2], new_tokens[:, 1:-1])
            words = np.concatenate([words, new_words])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(words)), merge_pos]
            can_merge = min_ranks != _SENTINEL_ID
            yield words[~can_merge], tokens[~can_merge, :-1]

            keep_mask = can_merge[:, None] & (
                np.arange(width + 1) != merge_pos[:, None] + 1
            )
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            words = words[can_merge]
            merge_pos = merge_pos[can_merge]
            merged = self._merged_ids[min_ranks[can_merge]]
            rows = np.arange(len(words))
            tokens[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._ranks(merged, tokens[rows, merge_pos + 1])
            ranks[rows, merge_pos - 1] = self._ranks(
                tokens[rows, merge_pos - 1], merged
            )

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        """Apply merges in the same order as ``_merge_short``, using a heap for O(n log n) time."""
        tokens.append(None)
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = []

        def push_pair(pos: int) -> None:
            if pos >= 0 and (right := tokens[next_pos[pos]]) is not None:
                if (key := tokens[pos] << 32 | right) in self._pairs:
                    heapq.heappush(
                        heap, (self._pairs.get_loc(key), pos, tokens[pos], right)
                    )

        for pos in range(len(tokens) - 1):
            push_pair(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if tokens[pos] == left and tokens[right_pos := next_pos[pos]] == right:
                tokens[pos], tokens[right_pos] = int(self._merged_ids[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token for token in tokens if token is not None]


def encode_documents(
    documents: DataFrame, codec: BytePairCodec, with_decoded: bool = False
) -> DataFrame:
    """Encode each document's ``text``, returning ``doc_id``, ``n_tokens`` and packed ``ids``.

    ``with_decoded`` adds the round-tripped text as ``decoded`` in the same pass. Null text is
    treated as empty and produces no tokens. Texts and words are never truncated. Rows are processed
    independently, so null and duplicate document ids are preserved and empty input produces empty
    output. Other columns are dropped.
    """

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        ids, offsets = codec.encode(chunk["text"])
        decoded = [codec.decode(ids, offsets)] if with_decoded else []
        return [chunk["doc_id"], np.diff(offsets), binary_array(ids, offsets), *decoded]

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    texts = documents.select("doc_id", text_or_empty())
    return map_chunks(texts, encode_chunk, schema, limit=ENCODING_CHUNK_BYTES)


def decode_documents(encoded: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode packed ``ids``, returning ``doc_id`` and ``text``. Null decodes to an empty string."""

    def decode_chunk(chunk: pa.RecordBatch) -> list:
        packed, offsets = flatten_bytes(chunk["ids"])
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Packed ids must have four bytes each.")
        return [
            chunk["doc_id"],
            codec.decode(packed.view(ID_TYPE), offsets // ID_TYPE.itemsize),
        ]

    df = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_chunks(df, decode_chunk, "doc_id long, text string", column="ids")


def _byte_symbols() -> list[str]:
    """Return the byte-to-Unicode table. Visible bytes map to themselves, others to U+0100 and up."""
    placeholders = map(chr, range(0x100, 0x200))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in characters
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")
