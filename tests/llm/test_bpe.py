import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerolake.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows

TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "S",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
]
TEXT_FRAGMENTS += [
    "the",
    "1",
    "²",
    "٣",
    "é",
    "é",
    "東",
    "🙂",
    "!",
    "<|endoftext|>",
    "<|",
    "aaaa",
]


def assert_codec_matches_tokenizer(tokenizer, codec, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids[offsets[i] : offsets[i + 1]].tolist() == expected, repr(text)
    assert codec.decode(ids, offsets).to_pylist() == texts


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=8,
    )
)
def test_encoding_matches_reference_and_round_trips(tokenizer, codec, texts):
    assert_codec_matches_tokenizer(tokenizer, codec, texts)


def test_encodes_word_lengths_around_heap_threshold(tokenizer, codec):
    word = generate_text(1, 500).replace(" ", "")
    texts = [
        text[:size]
        for text in (word, "a" * 999, " " * 999)
        for size in (*range(85, 105), 999)
    ]
    assert_codec_matches_tokenizer(tokenizer, codec, texts)


def test_decoding_arbitrary_ids_matches_reference(tokenizer, codec):
    rng = np.random.default_rng(3)
    ids = np.where(
        rng.random(600) < 0.6, rng.integers(256, size=600), np.arange(600) * 90
    )
    decoded = codec.decode(ids.astype(np.uint32), np.arange(0, 601, 6)).to_pylist()
    assert decoded == tokenizer.decode_batch(
        ids.reshape(-1, 6).tolist(), skip_special_tokens=False
    )


def test_edge_case_rows_round_trip(spark, tokenizer, codec):
    encoded_df = encode_documents(
        make_edge_case_documents(spark), codec, with_decoded=True
    )
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, len(ids), np.array(ids, "<u4").tobytes(), text or ""))
    assert_same_rows(encoded_df, expected)
    encoded_rows = [(row[0], row[2]) for row in expected]
    ids_df = make_df(spark, [*encoded_rows, (9, None)], "doc_id long, ids binary")
    expected_texts = [(row[0], row[3]) for row in expected]
    assert_same_rows(decode_documents(ids_df, codec), [*expected_texts, (9, "")])


def test_empty_table(spark, codec):
    assert encode_documents(documents(spark, []), codec).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
