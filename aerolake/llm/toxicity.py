"""Toxicity scoring of deobfuscated text.

Spark computes the document frequency of each word and word prefix in toxic and clean examples. The
most discriminative terms become features of two sparse logistic regressions, and the higher score
is used. One model uses only term counts, so surrounding clean text does not dilute an insult. The
other also uses term density, which separates a short toxic text from a long text that contains the
same stems by chance.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import (
    PREFIX_BYTE_MASKS,
    GOLDEN_GAMMA,
    find_runs,
    flatten_bytes,
    hash_words,
    uint64_windows,
    list_array,
    map_chunks,
)
from aerolake.llm.deobfuscation import Deobfuscator, letter_mask
from aerolake.llm.frames import (
    sample_by_id,
    settle,
    materialize_for_join,
    text_or_empty,
)
from aerolake.llm.logistic import Design, LinearModel, fit_logistic, sigmoid

THRESHOLD = 0.7

# Prefix lengths in bytes. Prefixes act as stems, matching all inflections of a word.
_STEM_BYTES = (4, 5, 6, 7)
_PREFILTER_BITS = 18
# Density is the term count per this many words. Shorter texts are not scaled up.
_DENSITY_WORDS = 100
_SPARSITY, _RIDGE = 0.15, 0.005


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted deobfuscator, the sorted term hashes, and the classifiers over those terms."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    classifiers: tuple[LinearModel, ...]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = compute_term_weights(self.deobfuscator.restore(texts), self.terms)
        log_odds = [
            bias
            + np.bincount(
                features.rows, features.values * weights[features.columns], len(texts)
            )
            for bias, weights in self.classifiers
        ]
        return sigmoid(np.max(log_odds, axis=0))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 500,
) -> ToxicityModel:
    """Fit the language model on all documents and the classifiers on a labelled sample.

    ``labels`` has ``doc_id`` and ``toxic``. Labels other than 0 and 1 and those with a null id are
    ignored, and an id with conflicting labels is toxic. At most ``max_examples`` labelled ids are
    sampled by hash, and texts are deduplicated. With no training examples, every score is 0.5.
    """
    deobfuscator = Deobfuscator.fit(documents)
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    sampled = sample_by_id(valid_labels, "doc_id", max_examples)
    sampled = sampled.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    labelled = documents.select("doc_id", text_or_empty()).join(
        materialize_for_join(sampled), "doc_id"
    )
    examples = settle(
        map_chunks(
            labelled.groupBy("text").agg(F.max("toxic").alias("toxic")),
            lambda chunk: [deobfuscator.restore(chunk["text"]), chunk["toxic"]],
            "text string, toxic int",
        )
    )
    terms = _select_discriminative_terms(examples, max_terms)
    design, targets = _build_training_matrix(examples, terms, max_examples)
    is_count = design.columns % 2 == 0
    count_design = Design(*(field[is_count] for field in design[:3]), design.width)
    models = [
        fit_logistic(matrix, targets, ridge=_RIDGE, sparsity=_SPARSITY)
        for matrix in (count_design, design)
    ]
    is_active = sum(model.weights for model in models).reshape(-1, 2).any(axis=1)
    classifiers = tuple(
        LinearModel(bias, weights[is_active.repeat(2)]) for bias, weights in models
    )
    return ToxicityModel(deobfuscator, terms[is_active], classifiers)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if score >= threshold, else 0).

    The score depends only on ``text``, which is never truncated. Null or empty text scores the same
    as any text with no model terms. Rows are scored independently, so null and duplicate ids pass
    through and empty input gives empty output. Other columns are dropped.
    """

    def score_chunk(chunk: pa.RecordBatch) -> list:
        scores = model.score(chunk["text"])
        return [chunk["doc_id"], scores, (scores >= threshold).astype(np.int32)]

    texts = documents.select("doc_id", text_or_empty())
    return map_chunks(texts, score_chunk, "doc_id long, score double, predicted int")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each lowercased word and prefix, and per-text word counts."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = find_runs(letter_mask(data), offsets)
    word_rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.firsts))
    prefixes = uint64_windows(data)[words.starts]
    lengths = words.ends - words.starts
    rows = [word_rows]
    terms = [hash_words(data, words)]
    for size in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        rows.append(word_rows[eligible])
        terms.append((prefixes[eligible] & PREFIX_BYTE_MASKS[size]) * GOLDEN_GAMMA)
    return (
        np.concatenate(rows),
        np.concatenate(terms).view(np.int64),
        np.diff(words.firsts),
    )


def compute_term_weights(texts: pa.Array, terms: np.ndarray) -> Design:
    """Build a sparse matrix with two columns per term: ``log1p(count)`` and ``log1p(density)``."""
    rows, hashes, n_words = _extract_terms(texts)
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[terms >> (64 - _PREFILTER_BITS)] = True
    hits = np.flatnonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
    columns = np.minimum(np.searchsorted(terms, hashes[hits]), len(terms) - 1)
    keys = (rows[hits].astype(np.int64) << 32 | columns)[terms[columns] == hashes[hits]]
    keys, counts = np.unique(keys, return_counts=True)
    rows = keys >> 32
    columns = 2 * (keys & 0xFFFFFFFF)
    densities = counts / np.maximum(n_words[rows] / _DENSITY_WORDS, 1)
    columns = np.column_stack([columns, columns + 1])
    values = np.column_stack([counts, densities])
    return Design(
        rows.repeat(2), columns.ravel(), np.log1p(values.ravel()), 2 * len(terms)
    )


def count_terms(chunk: pa.RecordBatch) -> list:
    """Return each term in the chunk with its toxic and total document frequencies."""
    rows, terms, _ = _extract_terms(chunk["text"])
    encoded = pa.array(terms).dictionary_encode()
    keys = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | rows)
    keys = keys[np.diff(keys, prepend=-1) != 0]
    toxic_counts = np.bincount(keys >> 32, chunk["toxic"].to_numpy()[keys & 0xFFFFFFFF])
    return [encoded.dictionary, toxic_counts.astype(np.int64), np.bincount(keys >> 32)]


def _select_discriminative_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the terms most associated with toxic examples, ranked by log-likelihood ratio."""
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return np.empty(0, np.int64)
    n_toxic, n_docs = F.col("toxic"), F.col("holders")

    def compute_class_llr(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (n_docs * rate))
        ).otherwise(0)

    llr = compute_class_llr(n_toxic, base_rate) + compute_class_llr(
        n_docs - n_toxic, 1 - base_rate
    )
    top_terms = (
        map_chunks(
            examples, count_terms, "term long, toxic long, holders long", limit=2 << 20
        )
        .groupBy("term")
        .agg(F.sum(n_toxic).alias("toxic"), F.sum(n_docs).alias("holders"))
        .filter((n_toxic >= 2) & (n_toxic > n_docs * base_rate))
        .orderBy(llr.desc(), "term")
        .limit(limit)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _build_training_matrix(
    examples: DataFrame, terms: np.ndarray, limit: int
) -> tuple[Design, np.ndarray]:
    """Return the design matrix and labels, ordered deterministically by text hash."""

    def featurize(chunk: pa.RecordBatch) -> list:
        features = compute_term_weights(chunk["text"], terms)
        offsets = np.searchsorted(features.rows, np.arange(len(chunk) + 1))
        arrays = [
            list_array(field, offsets) for field in (features.columns, features.values)
        ]
        return [chunk["lot"], chunk["toxic"], *arrays]

    schema = "lot long, toxic int, columns array<int>, values array<double>"
    featurized = map_chunks(
        examples.withColumn("lot", F.xxhash64("text")), featurize, schema
    )
    table = featurized.orderBy("lot").limit(limit).toArrow().combine_chunks()
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return Design(rows, columns, values, 2 * len(terms)), table["toxic"].to_numpy()
