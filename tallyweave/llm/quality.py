"""Semi-supervised document quality filtering with co-training (Blum and Mitchell, 1998).

Each label has two classifiers, one per feature view. In every round, both score all unlabelled documents, and each
is retrained with the other's high-confidence predictions as pseudo-labels. Confidence is calibrated on held-out
human labels, so a view that is uninformative for a label produces no pseudo-labels. The final score combines the
two calibrated views.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tallyweave.functions.columns import column
from tallyweave.llm.batches import Batches, rebatch_by_text_size, iter_text_slices
from tallyweave.llm.logistic import fit_logistic, sigmoid
from tallyweave.llm.quality_views import (
    VIEW_TYPE,
    VIEWS,
    View,
    ViewClassifier,
    extract_views,
)
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.plans.sizes import require_positive

# The desired value of each label for a document to pass the filter.
DEFAULT_DESIRED_LABELS = MappingProxyType({"quality": 1, "toxic": 0})

_CV_FOLDS = 3
_MIN_CALIBRATION_SAMPLES = 2 * _CV_FOLDS
_PSEUDO_LABEL_WEIGHT = 0.3


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Classifiers are trained on at most ``max_labelled`` labelled documents, sampled by id hash, and co-trained for
    ``exchanges`` rounds. Round n adds about n times ``pseudo_labels`` documents per label and view. These are sampled
    from the documents that the other view predicts with a calibrated probability of at least ``confidence``,
    stratified to match the class balance of the human labels.
    """

    max_labelled: int = 8_000
    exchanges: int = 2
    pseudo_labels: int = 500
    confidence: float = 0.97

    def __post_init__(self):
        require_positive("max_labelled", self.max_labelled)
        if not 0.5 < self.confidence < 1:
            raise ValueError(
                f"confidence must lie between 0.5 and 1, not {self.confidence!r}"
            )


class CalibratedView:
    """A single-view classifier, calibrated by Platt scaling on out-of-fold scores for the human labels.

    The first ``len(folds)`` rows have human labels. Calibration is skipped if either class has too few of them to
    cross-validate.
    """

    def __init__(self, view: View, targets: np.ndarray, folds: np.ndarray):
        labelled_idx = np.arange(len(folds))
        weights = np.where(
            np.arange(len(targets)) < len(folds), 1.0, _PSEUDO_LABEL_WEIGHT
        )
        self.pseudo_labels = len(targets) - len(folds)
        self._classifier = ViewClassifier(view, targets, weights)
        self._slope, self._shift = 1.0, 0.0
        scores = self._classifier.log_odds(view.take(labelled_idx))
        if (
            np.bincount(targets[labelled_idx], minlength=2).min()
            >= _MIN_CALIBRATION_SAMPLES
        ):
            for fold in range(_CV_FOLDS):
                val_idx = labelled_idx[folds == fold]
                train_idx = np.delete(np.arange(len(targets)), val_idx)
                fold_classifier = ViewClassifier(
                    view.take(train_idx), targets[train_idx], weights[train_idx]
                )
                scores[val_idx] = fold_classifier.log_odds(view.take(val_idx))
            (self._slope,), self._shift = fit_logistic(
                scores[:, None],
                _smooth_targets(targets[labelled_idx]),
                weights[labelled_idx],
                0.1,
            )
        self.held_out_log_odds = self._slope * scores + self._shift

    def log_odds(self, view: View) -> np.ndarray:
        return self._slope * self._classifier.log_odds(view) + self._shift


class LabelModel:
    """A stacked ensemble that combines one label's two calibrated views with logistic regression."""

    def __init__(self, labelled: pa.Table, pseudo_labelled: Mapping[str, pa.Table]):
        targets = labelled["target"].to_numpy()
        folds = np.argsort(np.argsort(targets, kind="stable")) % _CV_FOLDS
        self.prior, self.views = targets.mean(), {}
        for name in VIEWS:
            tables = (
                [labelled, pseudo_labelled[name]]
                if name in pseudo_labelled
                else [labelled]
            )
            view = View.from_arrow(
                pa.concat_arrays([table[name].combine_chunks() for table in tables])
            )
            self.views[name] = CalibratedView(
                view, np.concatenate([table["target"] for table in tables]), folds
            )
        view_logits = np.column_stack(
            [self.views[name].held_out_log_odds for name in VIEWS]
        )
        self._trust, self._shift = fit_logistic(
            view_logits, _smooth_targets(targets), np.ones(len(targets)), 1.0
        )

    def probability(self, views: Mapping[str, View]) -> np.ndarray:
        view_logits = np.column_stack(
            [self.views[name].log_odds(views[name]) for name in VIEWS]
        )
        return sigmoid(view_logits @ self._trust + self._shift)


@dataclass(frozen=True)
class QualityModel:
    """The desired value of each label (``wanted``), and a model for each label with examples of both classes."""

    wanted: dict[str, int]
    models: dict[str, LabelModel]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    desired_labels: Mapping[str, int] = DEFAULT_DESIRED_LABELS,
    training: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Co-train on ``docs`` and ``labels``, which has ``doc_id`` and a 0/1 column per key of ``desired_labels``.

    Null labels and labels with null or unknown ids are ignored. Multiple labels for an id are resolved by majority
    vote, with ties going to 1. Labelled documents are deduplicated by id.
    """
    label_names = list(desired_labels)
    votes = array(
        *((avg(column(name).cast("int")) >= 0.5).cast("int") for name in label_names)
    ).alias("votes")
    with scratch_scope():
        features = materialize(_with_feature_views(docs))
        doc_labels = materialize(
            labels.where(col("doc_id").isNotNull()).groupBy("doc_id").agg(votes)
        )
        sample = _sample_labelled_docs(features, doc_labels, training.max_labelled)
        labelled = {}
        for i, name in enumerate(label_names):
            label_rows = sample.append_column(
                "target", pc.list_element(sample["votes"], i)
            ).drop_null()
            if len(pc.unique(label_rows["target"])) == 2:
                labelled[name] = label_rows
        models = {
            name: LabelModel(label_rows, {}) for name, label_rows in labelled.items()
        }
        for round_num in range(1, training.exchanges + 1 if models else 0):
            pseudo_labels = _select_pseudo_labels(
                features,
                doc_labels,
                models,
                round_num * training.pseudo_labels,
                training.confidence,
            )
            for name in pc.unique(pseudo_labels["label"]).to_pylist():
                label_rows = pseudo_labels.filter(pc.field("label") == name)
                rows_by_view = {
                    view: label_rows.filter(pc.field("teacher") != view)
                    for view in VIEWS
                }
                models[name] = LabelModel(labelled[name], rows_by_view)
    return QualityModel(dict(desired_labels), models)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score each row, returning ``doc_id``, ``kept`` and ``<label>_score``, the probability that each label is 1.

    A row is kept unless the undesired value of some label is the more likely one. A label without examples of both
    classes has a null score and rejects nothing. Null text is treated as empty, a null source or language is its own
    category, and a null ``n_chars`` is computed from the text. The id is only passed through, so it may be null or
    duplicated. Text is never truncated. Other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select("doc_id", _predict_scores(docs, model).alias("scores"))
    score_cols = [
        col("scores")[i].alias(f"{name}_score") for i, name in enumerate(model.wanted)
    ]
    return scored.select(
        "doc_id",
        _passes_quality_filter(col("scores"), model).alias("kept"),
        *score_cols,
    )


def drop_rejected(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows that ``score_documents`` marks as kept, preserving all columns. Requires no shuffle."""
    return docs.where(_passes_quality_filter(_predict_scores(docs, model), model))


def _input_columns(docs: DataFrame) -> list[Column]:
    string_cols = [
        make_valid_utf8(docs[name].cast("string")).alias(name)
        for name in ("text", "lang", "source")
    ]
    return [*string_cols, docs["n_chars"].cast("bigint").alias("n_chars")]


def _predict_scores(docs: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_text_slices(batch.field("text")):
                views = extract_views(pa.RecordBatch.from_struct_array(batch[rows]))
                missing_scores = np.full(rows.stop - rows.start, np.nan)
                scores_by_label = {
                    name: label_model.probability(views)
                    for name, label_model in model.models.items()
                }
                scores = [
                    scores_by_label.get(name, missing_scores) for name in model.wanted
                ]
                yield pa.array(
                    np.column_stack(scores).tolist(),
                    pa.list_(pa.float64()),
                    from_pandas=True,
                )

    return score(struct(*_input_columns(docs)))


def _passes_quality_filter(scores: Column, model: QualityModel) -> Column:
    deviations = zip_with(
        scores,
        lit(list(model.wanted.values())),
        lambda score, desired: F.abs(score - desired),
    )
    return coalesce(array_max(deviations) <= 0.5, lit(True))


def _smooth_targets(targets: np.ndarray) -> np.ndarray:
    """Apply Platt's label smoothing, which prevents overconfidence on small, perfectly separable samples."""
    negatives, positives = np.bincount(targets, minlength=2)
    return np.where(
        targets == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )


def _with_feature_views(docs: DataFrame) -> DataFrame:
    def add_views(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            views = {
                name: view.to_arrow() for name, view in extract_views(chunk).items()
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "draw": chunk["draw"]} | views
            )

    inputs = docs.select(col("doc_id").cast("bigint"), *_input_columns(docs))
    schema = ", ".join(
        ["doc_id bigint", "draw bigint", *(f"{name} {VIEW_TYPE}" for name in VIEWS)]
    )
    return inputs.withColumn("draw", xxhash64(*inputs.columns)).mapInArrow(
        add_views, schema
    )


def _sample_labelled_docs(
    features: DataFrame, doc_labels: DataFrame, limit: int
) -> pa.Table:
    deduped = features.groupBy("doc_id").agg(F.min("draw").alias("draw"))
    return _collect_with_views(
        doc_labels.join(deduped, "doc_id").orderBy(xxhash64("doc_id")).limit(limit),
        features,
    )


def _collect_with_views(sample: DataFrame, features: DataFrame) -> pa.Table:
    """Collect a bounded sample and its feature views to the driver, in a deterministic order."""
    sample = materialize(sample)
    views = features.drop("doc_id").join(
        broadcast(sample.select("draw")), "draw", "left_semi"
    )
    views = views.dropDuplicates(["draw"]).toArrow()
    rows = sample.toArrow().sort_by("draw")
    indices = pc.index_in(rows["draw"], views["draw"].combine_chunks())
    return pa.table(
        [*rows.columns, *(views[name].take(indices) for name in VIEWS)],
        [*rows.column_names, *VIEWS],
    )


def _select_pseudo_labels(
    features: DataFrame,
    doc_labels: DataFrame,
    models: Mapping[str, LabelModel],
    quota: int,
    min_confidence: float,
) -> pa.Table:
    """Sample confident predictions on unlabelled documents, with their ``label``, ``teacher`` view and ``target``."""

    def predict_confident(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["content"].field("tokens"))
        ):
            for teacher in VIEWS:
                view = View.from_arrow(chunk[teacher])
                for label, model in models.items():
                    probability = sigmoid(model.views[teacher].log_odds(view))
                    pred_cols = {
                        "label": [label] * len(chunk),
                        "teacher": [teacher] * len(chunk),
                    }
                    pred_cols["target"] = (probability > 0.5).astype(np.int32)
                    preds = pa.record_batch(
                        {"doc_id": chunk["doc_id"], "draw": chunk["draw"]} | pred_cols
                    )
                    yield preds.filter(
                        np.maximum(probability, 1 - probability) >= min_confidence
                    )

    preds = features.mapInArrow(
        predict_confident,
        "doc_id bigint, draw bigint, label string, teacher string, target int",
    )
    preds = materialize(preds.join(doc_labels, "doc_id", "left_anti").drop("doc_id"))
    strata_cols = ["label", "teacher", "target"]
    prior = map_from_arrays(
        lit(list(models)), lit([float(model.prior) for model in models.values()])
    )
    class_share = F.abs(1 - col("target") - prior[col("label")])
    # Small enough to broadcast: one row per label, view and class.
    sample_rates = preds.groupBy(*strata_cols).agg(
        (quota * class_share / count("*")).alias("chance")
    )
    uniform = shiftrightunsigned("draw", 11) / 2**53
    sampled = preds.join(broadcast(sample_rates), strata_cols).where(
        uniform < col("chance")
    )
    return _collect_with_views(sampled.drop("chance").distinct(), features)
