"""Substring deduplication by streaming documents through suffix automata of reference shards.

The corpus is matched against itself, and streaming all of it through every shard would take
quadratic time. Instead, each passage is routed to the only shard that can contain its source:

1. Every window of ``min_words`` words selects a content-defined anchor: its word n-gram with the
   smallest hash (the minimizer). Identical windows select the same anchor, so a window with a
   unique anchor cannot be a duplicate.
2. The windows at the first occurrence of a repeated anchor form the reference text. It is split
   into shards of bounded size, and the executors build one automaton per shard.
3. The windows at later occurrences are streamed through that shard's automaton. Matching statistics
   give their maximal repeated spans. The automata are broadcast if small enough; otherwise each is
   shuffled to the batches that need it. A passage shared by many documents is therefore indexed
   once and matched by many tasks.
4. Unmatched windows may still duplicate each other. These few are reprocessed with the whole window
   as the anchor until none remain.

Near-duplicates break into many short segments. A document's segments are grouped into one row per
document, or per document and shard.

Hashes are used only for routing. A word is removed only after an exact match in an automaton.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    Batches,
    WordSpans,
    iter_chunks,
    find_words,
    flatten_bytes,
    hash_ngrams,
    hash_words,
    list_array,
    map_batches,
    map_chunks,
    counts_to_offsets,
    ragged_indices,
    sliding_minimum,
)
from aerolake.llm.frames import (
    settle,
    materialize_for_join,
    text_or_empty,
    with_annotations,
)
from aerolake.llm.suffix_automaton import SuffixAutomaton
from aerolake.operators.joins import join_lookup

MIN_WORDS = 20
SHARD_WORDS = 50_000

_ANCHOR_WORDS = 8
# Serialized automata do not compress further, and Spark copies a table several times to broadcast it.
_AUTOMATA_BROADCAST_BYTES = 16 << 20
_MAX_DOC_ID = (1 << 63) - 1
# Documents are keyed by id and text hash. Passage keys add the offset of the passage's first word.
_DOCUMENT_KEY = ["doc", "variant"]
_PASSAGE_KEY = [*_DOCUMENT_KEY, "start"]
_RUN_COLUMNS = ["is_reference", "start", "first", "end"]
_SEGMENTS_SCHEMA = "array<struct<start: int, text: binary>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller ``doc_id``, or starts earlier in the same
    document. Words are split on ASCII whitespace and compared exactly, always against the original
    input. The remaining text keeps its whitespace. Adds ``removed_spans``, the maximal ranges of
    removed words as structs of ``start`` and ``end`` (zero-based, end exclusive), and
    ``n_removed``. ``shard_words`` controls automaton size and does not affect the result.

    Returns one row per input row; empty input gives empty output. Null text stays null, and long
    texts are not truncated. Null ids sort last. Rows with the same id are not ordered relative to
    each other: each keeps any passage that no smaller id contains, so duplicate rows get the same
    result as a single row. Other columns pass through unless they share an output column's name.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc")
    variant = F.hash("text").alias("variant")
    text = text_or_empty().cast("binary").alias("text")
    initial_passages = F.array(_passage_struct(F.lit(0), F.col("text")))
    pending = documents.select(doc, variant, text).withColumn(
        "passages", initial_passages
    )

    matched_dfs = []
    anchor_words = min(_ANCHOR_WORDS, min_words)
    while not matched_dfs or not pending.isEmpty():
        candidates = _extract_candidate_segments(
            pending, min_words, anchor_words, shard_words
        )
        match_results = settle(
            _match_against_shards(candidates, min_words, shard_words)
        )
        matched_dfs.append(match_results.filter(F.size("spans") > 0).drop("unmatched"))
        pending = settle(_get_pending_passages(match_results))
        anchor_words = min_words

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        spans = F.coalesce(annotation["spans"], F.array())
        # Send only the texts that change to the Python UDF.
        udf_input = F.when(annotation.isNotNull(), F.col("text")).otherwise("")
        deduplicated = F.arrow_udf(_remove_spans, "string")(udf_input, spans)
        sizes = F.transform(spans, lambda span: span["end"] - span["start"])
        return {
            "text": F.when(annotation.isNull(), F.col("text")).otherwise(deduplicated),
            "removed_spans": spans,
            "n_removed": F.aggregate(
                sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
            ),
        }

    spans = _merge_spans(reduce(DataFrame.unionByName, matched_dfs))
    return with_annotations(
        documents, F.struct(doc, variant), spans, build_output_columns
    )


def _passage_struct(start: Column, text: Column) -> Column:
    return F.struct(start.alias("start"), F.octet_length(text).alias("size"))


def _get_pending_passages(match_results: DataFrame) -> DataFrame:
    """Collect each document's unmatched ``passages`` in order, concatenating them as ``text``."""
    texts = F.col("unmatched.text").cast("array<string>")
    return (
        match_results.filter(F.size("unmatched") > 0)
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list("unmatched"))).alias("unmatched"))
        .select(
            *_DOCUMENT_KEY,
            F.array_join(texts, "").cast("binary").alias("text"),
            F.transform("unmatched", lambda x: _passage_struct(x.start, x.text)).alias(
                "passages"
            ),
        )
    )


def _read_passages(
    chunk: pa.RecordBatch,
) -> tuple[np.ndarray, WordSpans, np.ndarray, np.ndarray]:
    """Return the bytes and word spans of all passages, and each passage's row index and start."""
    data, _ = flatten_bytes(chunk["text"])
    starts, sizes = (
        field.to_numpy() for field in chunk["passages"].flatten().flatten()
    )
    rows, _ = ragged_indices(chunk["passages"].value_lengths().to_numpy())
    return data, find_words(data, counts_to_offsets(sizes)), rows, starts


def _find_anchors(chunk: pa.RecordBatch, min_words: int, anchor_words: int) -> list:
    """Return each document's anchors with their passage, first window and window count."""
    data, words, rows, starts = _read_passages(chunk)
    ngram_hashes = hash_ngrams(hash_words(data, words), anchor_words)
    keys = ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    passages, positions = ragged_indices(
        np.maximum(np.diff(words.firsts) - min_words + 1, 0)
    )
    min_keys = sliding_minimum(keys, min_words - anchor_words + 1)[
        words.firsts[passages] + positions
    ]
    anchor_indices = (min_keys & 0xFFFFFFFF).astype(np.int64)
    changes = np.flatnonzero(np.diff(anchor_indices, prepend=-1))
    passages = passages[changes]
    counts = np.diff(changes, append=len(positions))
    row_offsets = np.searchsorted(rows[passages], np.arange(len(chunk) + 1))
    fields = (
        starts[passages],
        ngram_hashes[anchor_indices[changes]].view(np.int64),
        positions[changes],
        counts,
    )
    return [
        *chunk.select(_DOCUMENT_KEY).columns,
        *(list_array(field, row_offsets) for field in fields),
    ]


def _find_runs(pending: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Find each document's ``runs`` of repeated anchors; ``owner`` is their earliest document."""
    fields = {"start": "int", "anchor": "long", "first": "int", "count": "int"}
    fields_ddl = ", ".join(f"{name} array<{dtype}>" for name, dtype in fields.items())
    anchors = map_chunks(
        pending,
        partial(_find_anchors, min_words=min_words, anchor_words=anchor_words),
        f"doc long, variant int, {fields_ddl}",
    )
    anchors = settle(anchors).select(*_DOCUMENT_KEY, F.inline(F.arrays_zip(*fields)))
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(F.min("doc").alias("owner"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .drop("occurrences")
    )
    position = F.col("start") + F.col("first")
    end = F.col("first") + F.col("count")
    min_position = F.min(position).over(Window.partitionBy("doc", "variant", "anchor"))
    run_window = Window.partitionBy(*_PASSAGE_KEY, "owner", "is_reference").orderBy(
        "first"
    )
    is_run_start = F.coalesce(F.col("first") > F.lag(end).over(run_window), F.lit(True))
    reference_words = F.when(F.col("is_reference"), F.col("end") - F.col("first"))
    return (
        join_lookup(anchors, repeated_anchors, "anchor", "inner")
        .repartition("doc", "variant")
        .withColumn(
            "is_reference",
            (F.col("doc") == F.col("owner")) & (position == min_position),
        )
        .withColumn("opens_run", is_run_start.cast("int"))
        .withColumn("run", F.sum("opens_run").over(run_window))
        .groupBy(*_PASSAGE_KEY, "owner", "is_reference", "run")
        .agg(F.min("first").alias("first"), (F.max(end) + (min_words - 1)).alias("end"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.collect_list(F.struct("owner", *_RUN_COLUMNS)).alias("runs"),
            F.sum(reference_words).alias("reference_words"),
        )
    )


def _extract_candidate_segments(
    pending: DataFrame, min_words: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return separate rows of reference and query segments for each document and ``shard``."""
    # Checkpoint to free the anchor shuffle files before the texts are shuffled.
    runs = settle(_find_runs(pending, min_words, anchor_words))
    n_shards = -(-(runs.agg(F.sum("reference_words")).first()[0] or 1) // shard_words)

    def assign_shard(run: Column) -> Column:
        shard = F.pmod(F.xxhash64(run["owner"]), n_shards).alias("shard")
        return F.struct(shard, *[run[name].alias(name) for name in _RUN_COLUMNS])

    sharded_runs = runs.select(
        *_DOCUMENT_KEY, F.sort_array(F.transform("runs", assign_shard)).alias("runs")
    )
    schema = "doc long, variant int, shard long, is_reference boolean, words long"
    with_runs = pending.join(sharded_runs, _DOCUMENT_KEY)
    return settle(
        map_chunks(with_runs, _slice_runs, f"{schema}, stretches {_SEGMENTS_SCHEMA}")
    )


def _slice_runs(chunk: pa.RecordBatch) -> list:
    data, words, passage_rows, passage_starts = _read_passages(chunk)
    rows, _ = ragged_indices(chunk["runs"].value_lengths().to_numpy())
    shard, is_reference, start, first, end = map(
        np.asarray, chunk["runs"].flatten().flatten()
    )
    passages = np.searchsorted(passage_rows << 32 | passage_starts, rows << 32 | start)
    word_offsets = words.firsts[passages]
    text_bytes = data.tobytes()
    byte_ranges = zip(
        words.starts[word_offsets + first].tolist(),
        words.ends[word_offsets + end - 1].tolist(),
    )
    texts = [text_bytes[low:high] for low, high in byte_ranges]
    segments = pa.StructArray.from_arrays([start + first, texts], ["start", "text"])
    group_starts = np.flatnonzero(
        np.diff([rows, shard, is_reference], prepend=-1).any(axis=0)
    )
    return [
        *chunk.select(_DOCUMENT_KEY).take(rows[group_starts]).columns,
        shard[group_starts],
        is_reference[group_starts],
        np.add.reduceat(end - first, group_starts),
        list_array(segments, np.append(group_starts, len(rows))),
    ]


def _match_against_shards(
    candidates: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Return the matched ``spans`` and ``unmatched`` segments for each row of query segments."""
    shards = (
        candidates.filter("is_reference")
        .select("shard", F.explode("stretches.text").alias("text"))
        .groupBy("shard")
        .agg(F.collect_set("text").alias("texts"))
    )
    automata = map_batches(shards, _build_automata, "shard long, automaton binary")

    # Size batches at a few times the shard length to amortize automaton deserialization.
    queries = candidates.filter(~F.col("is_reference"))
    batch_counts = queries.groupBy("shard").agg(
        F.ceil(F.sum("words") / (4 * shard_words)).alias("batches")
    )
    # With shard as a top-level grouping key, Spark could keep all of its batches in one task.
    batch_key = F.struct(
        "shard", F.pmod(F.xxhash64(*_DOCUMENT_KEY), F.col("batches"))
    ).alias("batch")
    batches = (
        queries.join(materialize_for_join(batch_counts), "shard")
        .groupBy(batch_key)
        .agg(F.collect_list(F.struct(*_DOCUMENT_KEY, "stretches")).alias("documents"))
        .select("batch.shard", "documents")
    )
    spans_schema = "array<struct<start: int, end: int>>"
    return map_batches(
        batches.join(
            materialize_for_join(automata, _AUTOMATA_BROADCAST_BYTES), "shard"
        ),
        partial(_match_passage_batches, min_words=min_words),
        f"doc long, variant int, spans {spans_schema}, unmatched {_SEGMENTS_SCHEMA}",
    )


def _build_automata(batches: Batches) -> Iterator[list]:
    for batch in batches:
        for shard, texts in zip(batch["shard"].to_pylist(), batch["texts"]):
            yield [[shard], [SuffixAutomaton.build(texts.as_py()).to_bytes()]]


def _match_passage_batches(batches: Batches, min_words: int) -> Iterator[list]:
    for batch in batches:
        for serialized, documents in zip(batch["automaton"], batch["documents"]):
            automaton = SuffixAutomaton.from_bytes(serialized.as_py())
            doc, variant, segments = documents.values.flatten()
            results = [
                _match_segments(automaton, row, min_words)
                for row in segments.to_pylist()
            ]
            yield [doc, variant, *map(list, zip(*results))]


def _match_segments(
    automaton: SuffixAutomaton, segments: list[dict], min_words: int
) -> tuple[list, list]:
    spans, unmatched = [], []
    for segment in segments:
        start = segment["start"]
        words = segment["text"].split()
        first = 0
        lengths = automaton.matching_statistics(words)[min_words - 1 :]
        for is_match, windows in groupby([length >= min_words for length in lengths]):
            count = len(list(windows))
            end = first + count + min_words - 1
            if is_match:
                spans.append((start + first, start + end))
            else:
                unmatched.append((start + first, b" ".join(words[first:end])))
            first += count
    return spans, unmatched


def _merge_spans(matched: DataFrame) -> DataFrame:
    """Return sorted ``spans`` per document ``key``, merging adjacent and overlapping ones."""
    all_spans = F.flatten(F.collect_list("spans"))
    # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    starts = F.filter(
        "start", lambda start, i: (i == 0) | (start > F.get("end", i - 1))
    )
    ends = F.filter(
        "end", lambda end, i: F.coalesce(F.get("start", i + 1) > end, F.lit(True))
    )
    spans = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return (
        matched.groupBy(*_DOCUMENT_KEY)
        .agg(*[F.sort_array(all_spans[name]).alias(name) for name in ("start", "end")])
        .select(F.struct(*_DOCUMENT_KEY).alias("key"), spans.alias("spans"))
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span's words and trailing whitespace from the texts."""
    deduplicated = []
    for chunk in iter_chunks(
        [pa.record_batch([texts, spans], names=["text", "spans"])]
    ):
        data, offsets = flatten_bytes(chunk["text"])
        words = find_words(data, offsets)
        text_bytes = data.tobytes()
        for row, row_spans in enumerate(chunk["spans"].to_pylist()):
            starts = words.starts[words.firsts[row] : words.firsts[row + 1]]
            cursor = offsets[row]
            text_end = offsets[row + 1]
            parts = []
            for span in row_spans:
                parts.append(text_bytes[cursor : starts[span["start"]]])
                cursor = starts[span["end"]] if span["end"] < len(starts) else text_end
            prefix = b"".join(parts)
            deduplicated.append(
                prefix + text_bytes[cursor:text_end]
                if cursor < text_end
                else prefix.rstrip()
            )
    return pa.array(deduplicated, pa.string())
