"""Pack tokenised documents into training sequences with little padding.

A document is split only if it exceeds the context window. Spark counts the pieces by length, a
packing plan is solved from that histogram, and each piece is joined to its slot on its length and
its rank among the pieces of that length.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    binary_array,
    map_chunks,
    counts_to_offsets,
    ragged_indices,
)
from aerolake.llm.bpe import ENCODING_CHUNK_BYTES, ID_TYPE, BytePairCodec
from aerolake.llm.frames import settle, text_or_empty
from aerolake.llm.packing_plan import Pattern, plan_sequences
from aerolake.operators.ordering import with_row_numbers

CONTEXT_LENGTH = 2048

_SLOT_COLUMNS = [
    "slot_length",
    "first_rank",
    "pieces",
    "first_sequence",
    "copies",
    "first_offset",
]


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenise, split and pack documents; see ``split_into_pieces`` and ``place_pieces``."""
    return place_pieces(split_into_pieces(documents, codec, window, eos_id), window)


def split_into_pieces(
    documents: DataFrame,
    codec: BytePairCodec,
    window: int = CONTEXT_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id`` and split it into full windows and a remainder.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, the packed
    ``ids`` and ``doc_tokens``. A null or empty text yields only the EOS token; long texts are not
    truncated. Each row is a separate document, even if its id is null or duplicated. Empty input
    produces no pieces. Other columns are dropped.
    """

    def tokenise_and_split(chunk: pa.RecordBatch) -> list:
        token_ids, offsets = codec.encode(chunk["text"])
        token_counts = np.diff(offsets) + 1
        doc_idx, piece_idx = ragged_indices(-(-token_counts // window))
        lengths = np.minimum(token_counts[doc_idx] - piece_idx * window, window)
        packed_ids = binary_array(
            np.insert(token_ids, offsets[1:], eos_id), counts_to_offsets(lengths)
        )
        return [
            chunk["doc_id"].take(doc_idx),
            piece_idx * window,
            lengths,
            packed_ids,
            token_counts[doc_idx],
        ]

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    texts = documents.select("doc_id", text_or_empty())
    return map_chunks(texts, tokenise_and_split, schema, limit=ENCODING_CHUNK_BYTES)


def place_pieces(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, max_depth: int = 3
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are assigned in ``doc_id`` and ``start`` order, nulls first, and duplicates each get their
    own position. Ranking is spread across tasks even when lengths are heavily skewed. Other columns
    pass through.
    """
    indexed_pieces = settle(
        pieces.select(
            F.struct(*pieces.columns).alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    piece_keys = indexed_pieces.select(
        "piece.doc_id", "piece.start", "piece.length", "serial"
    )
    length = F.col("length")
    length_counts = piece_keys.groupBy(
        F.when(length.between(1, window), length).otherwise(0)
    ).count()
    histogram = np.zeros(window + 1, np.int64)
    for piece_length, count in length_counts.collect():
        histogram[piece_length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}."
        )

    # Each pattern exhausts a length or a packing strategy, so the window bounds this table's size.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, max_depth))
    )
    ranked = with_row_numbers(
        piece_keys, ["doc_id", "start", "serial"], within=["length"]
    )
    rank_in_slot = F.col("position") - F.col("first_rank")
    copies = F.col("copies")
    join_condition = (
        (length == F.col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank_in_slot < F.col("pieces"))
    )
    assignments = ranked.join(F.broadcast(slots), join_condition).select(
        "serial",
        (F.col("first_sequence") + F.call_function("div", rank_in_slot, copies)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank_in_slot % copies * length).alias("offset"),
    )
    passthrough_names = pieces.drop("sequence_id", "offset").columns
    passthrough_cols = [F.col("piece")[name].alias(name) for name in passthrough_names]
    return indexed_pieces.join(assignments, "serial").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(
    placed_pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``sequence_id``, packed ``ids`` padded to the window, and ``lengths``.

    ``lengths`` lists the piece lengths in order, so a trainer can build the attention mask.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_ids = F.rpad(
        token_ids, window * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    lengths = F.col("pieces.length").alias("lengths")
    return sequences.select("sequence_id", padded_ids.alias("ids"), lengths)


def _build_slot_table(plan: list[Pattern]) -> pa.Table:
    """Build a lookup from rank ranges to sequence positions, with one row per pattern and length."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for length_counts, repeats in plan:
        offset = 0
        for length, copies in length_counts.items():
            num_pieces = copies * repeats
            rows.append(
                (
                    length,
                    assigned_counts[length] + 1,
                    num_pieces,
                    first_sequence,
                    copies,
                    offset,
                )
            )
            assigned_counts[length] += num_pieces
            offset += copies * length
        first_sequence += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)
