"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier sees only a document's content and another only its page metadata. In each exchange,
both score all unlabelled documents on the cluster, and each hands its most confident verdicts to
the other as labels. In the end each is calibrated on labels that neither was fitted on, and the two
calibrated opinions are weighed into one score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.batches import Batches, map_batches
from aerolake.llm.frames import settle
from aerolake.llm.logistic import Design, LinearModel, fit_logistic, sigmoid
from aerolake.llm.quality_views import (
    NUM_FEATURE_BUCKETS,
    VIEWS,
    extract_document_features,
)
from aerolake.operators.joins import join_lookup

_CALIBRATION_STRIDE = 4
_NUM_SHORTLISTS = 8


@dataclass(frozen=True)
class CoTrainingConfig:
    """How much is learnt from what."""

    # The most labelled rows that are used, drawn by hash. A quarter of them calibrates.
    max_examples: int = 20_000
    exchanges: int = 3
    # The most pseudo-labels that a view hands over in one exchange, split like the true labels.
    labels_per_exchange: int = 1_000
    # How sure a view must be of a pseudo-label, and what one weighs against a true label.
    min_confidence: float = 0.9
    pseudo_label_weight: float = 0.2


class TrainingExamples(NamedTuple):
    """Rows of slots in one view, with their labels and weights."""

    slots: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier of each view, how they are weighed, and what each was handed."""

    views: dict[str, LinearModel]
    blend: LinearModel
    pseudo_labels: dict[str, int]


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Learn from ``labels`` of ``doc_id`` and ``quality``, and score every document.

    Gives ``doc_id``, ``content_score``, ``metadata_score``, their combination ``score``, each the
    chance of good quality, and ``kept`` from a score of ``threshold`` on. Documents need ``doc_id``
    and ``text``; ``source``, ``lang`` and ``url`` are used if they are there, with null as one more
    value. Other columns are left out.

    A null text is empty, and texts of any length are read whole. Every row is scored, also with a
    null or repeated id, and an empty table stays empty. Labels other than 0 and 1 and those without
    an id are ignored, and an id with both is bad. Without any label, all scores are one half.
    """
    described = settle(extract_document_features(documents))
    return score_quality(
        described, fit_quality_model(described, labels, settings), threshold
    )


def fit_quality_model(
    described: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train on the rows of ``describe_documents``. Ties in confidence are broken by hash."""
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    known = known.agg(F.min("quality").cast("int").alias("label"))
    lot = F.xxhash64("doc_id", *VIEWS).alias("lot")
    rows = settle(join_lookup(described, known, "doc_id").select(lot, "label", *VIEWS))
    drawn = (
        rows.filter("label IS NOT NULL")
        .orderBy("lot")
        .limit(settings.max_examples)
        .toArrow()
    )
    if not len(drawn):
        blank = LinearModel(0.0, np.zeros(NUM_FEATURE_BUCKETS))
        return QualityModel(
            dict.fromkeys(VIEWS, blank), _unit_weight_model(2), dict.fromkeys(VIEWS, 0)
        )
    calibrates = np.arange(1, len(drawn) + 1) % _CALIBRATION_STRIDE == 0
    seeds = drawn.filter(~calibrates)
    held_back = drawn.filter(calibrates)

    examples = {view: [_build_examples(seeds, view, 1.0)] for view in VIEWS}
    models = {view: _fit_view(examples[view]) for view in VIEWS}
    handed_over = np.empty(0, np.int64)
    good_share = pc.mean(seeds["label"]).as_py()
    for _ in range(settings.exchanges):
        picks = _select_pseudo_labels(
            rows.filter("label IS NULL"), models, handed_over, good_share, settings
        )
        if not len(picks):
            break
        handed_over = np.union1d(handed_over, picks["lot"])
        for view in VIEWS:
            if len(taught := picks.filter(pc.field("teacher") != view)):
                examples[view].append(
                    _build_examples(taught, view, settings.pseudo_label_weight)
                )
                models[view] = _fit_view(examples[view])

    received = {
        view: sum(len(own.labels) for own in examples[view][1:]) for view in VIEWS
    }
    return QualityModel(*_calibrate(models, held_back), received)


def score_quality(
    described: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Score the rows of ``describe_documents``; the columns are those of ``classify_quality``."""

    def score(batch: pa.RecordBatch) -> list:
        opinions = _predict_view_log_odds(model.views, batch)
        scores = sigmoid(model.blend.log_odds(opinions))
        return [batch["doc_id"], *sigmoid(opinions).T, scores, scores >= threshold]

    schema = "doc_id long, content_score double, metadata_score double, score double, kept boolean"
    return map_batches(described, lambda batches: map(score, batches), schema)


def _get_feature_indices(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return (
        pc.list_flatten(rows[view])
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _build_examples(rows: pa.Table, view: str, weight: float) -> TrainingExamples:
    return TrainingExamples(
        _get_feature_indices(rows, view),
        rows["label"].to_numpy(),
        np.full(len(rows), weight),
    )


def _fit_view(parts: list[TrainingExamples]) -> LinearModel:
    slots, labels, weights = map(np.concatenate, zip(*parts))
    rows = np.repeat(np.arange(len(slots)), slots.shape[1])
    design = Design(rows, slots.ravel(), np.ones(slots.size), NUM_FEATURE_BUCKETS)
    return fit_logistic(design, labels, ridge=0.5, row_weights=weights, sweeps=20)


def _predict_view_log_odds(
    models: dict[str, LinearModel], rows: pa.Table | pa.RecordBatch
) -> np.ndarray:
    """The log-odds of good quality, with one column per view."""
    sums = [
        models[view].bias
        + models[view].weights[_get_feature_indices(rows, view)].sum(1)
        for view in VIEWS
    ]
    return np.column_stack(sums)


def _select_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    handed_over: np.ndarray,
    good_share: float,
    settings: CoTrainingConfig,
) -> pa.Table:
    """Each view's surest new verdicts of either label, with that view as their ``teacher``."""
    good = round(settings.labels_per_exchange * good_share)
    quotas = {0: settings.labels_per_exchange - good, 1: good}

    def surest(rows: pa.Table) -> Iterator[tuple[str, int, np.ndarray]]:
        lots = rows["lot"].to_numpy()
        is_new = ~np.isin(lots, handed_over)
        for view, log_odds in zip(VIEWS, _predict_view_log_odds(models, rows).T):
            for label, quota in quotas.items():
                margins = log_odds if label else -log_odds
                sure = np.flatnonzero(
                    is_new & (sigmoid(margins) >= settings.min_confidence)
                )
                yield view, label, sure[
                    np.lexsort([lots[sure], -margins[sure]])[:quota]
                ]

    def shortlist(batches: Batches) -> Batches:
        best = []
        for batch in batches:
            rows = pa.Table.from_batches([*best, batch])
            numbers = np.unique(np.concatenate([own for _, _, own in surest(rows)]))
            best = rows.take(numbers).to_batches()
        yield from best

    # Every task keeps its own best rows, and a fixed number of tasks the best of those.
    nominees = unlabelled.mapInArrow(shortlist, unlabelled.schema).repartition(
        _NUM_SHORTLISTS
    )
    finalists = (
        nominees.mapInArrow(shortlist, unlabelled.schema).drop("label").toArrow()
    )
    return pa.concat_tables(
        finalists.take(numbers)
        .append_column("teacher", pa.repeat(view, len(numbers)))
        .append_column("label", pa.repeat(label, len(numbers)))
        for view, label, numbers in surest(finalists)
    )


def _unit_weight_model(width: int) -> LinearModel:
    return LinearModel(0.0, np.ones(width))


def _calibrate(
    models: dict[str, LinearModel], held_back: pa.Table
) -> tuple[dict[str, LinearModel], LinearModel]:
    """Rescale each view's log-odds to the held-back labels (Platt), then weigh the two views."""
    labels = held_back["label"].to_numpy()
    calibrated = {}
    for view, log_odds in zip(VIEWS, _predict_view_log_odds(models, held_back).T):
        design = Design.of_matrix(log_odds[:, None])
        shift, (slope,) = fit_logistic(design, labels, prior=_unit_weight_model(1))
        bias, weights = models[view]
        calibrated[view] = LinearModel(shift + slope * bias, slope * weights)
    design = Design.of_matrix(_predict_view_log_odds(calibrated, held_back))
    return calibrated, fit_logistic(
        design, labels, prior=_unit_weight_model(len(VIEWS))
    )
