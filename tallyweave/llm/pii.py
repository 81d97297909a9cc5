"""Detect and redact personally identifiable information (PII) using weak supervision (Ratner et al., 2016).

Three labelers vote on every candidate span in the corpus. Expectation-maximization (EM) estimates each labeler's
accuracy from their agreement, which gives every candidate a probabilistic label. A span classifier is trained on
these labels, with the candidate's kind, length and adjacent characters as additional features.

Each candidate is represented by a short vector of categorical features. Training only needs the count of each
distinct vector, so it covers every document and collects at most ``prod(_FEATURE_VALUES)`` rows to the driver.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tallyweave.llm.batches import Batches, rebatch_by_text_size, iter_text_slices
from tallyweave.llm.logistic import fit_logistic, sigmoid
from tallyweave.llm.pii_labelers import KINDS, LABELERS

# Cardinality of each feature: the three votes, the kind, the length, and the preceding and following characters.
_FEATURE_VALUES = (3, 3, 3, len(KINDS), 8, 3, 3)
_FIRST_COLUMNS = np.cumsum((0, *_FEATURE_VALUES[:-1]))
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.85, 20
_UNVOTED_PROBABILITY = 0.05
_EM_STEPS = 200
_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "base": pa.bool_(),
        "score": pa.float64(),
    }
)


class _Candidate(NamedTuple):
    kind: int
    start: int
    end: int
    features: tuple[int, ...]

    @property
    def is_base(self) -> bool:
        return KINDS[self.kind].base and self.features[0] == 2


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and span classifier parameters."""

    reliabilities: dict[str, float]
    slopes: np.ndarray
    intercept: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(_design(features) @ self.slopes + self.intercept)


def train_span_model(docs: DataFrame) -> SpanModel:
    """Train on all candidate spans in ``text``. With few or no candidates, labelers are treated as equally accurate."""

    def count_features(batches: Batches) -> Batches:
        spans_by_doc = (
            spans
            for batch in rebatch_by_text_size(batches)
            for _, _, spans in _candidates(batch["text"])
        )
        counts = Counter(span.features for spans in spans_by_doc for span in spans)
        columns = [
            pa.array(counts.keys(), pa.list_(pa.int32())),
            pa.array(counts.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, ["features", "cnt"])

    partial_counts = docs.select(make_valid_utf8("text").alias("text")).mapInArrow(
        count_features, "features array<int>, cnt bigint"
    )
    rows = sorted(partial_counts.groupBy("features").sum("cnt").collect())
    features = np.array([row[0] for row in rows], int).reshape(-1, len(_FEATURE_VALUES))
    counts = np.array([row[1] for row in rows], float)
    accuracies = estimate_accuracies(features[:, : len(LABELERS)] - 1, counts)

    # Add one synthetic example per vote combination, without other features, so even a tiny corpus covers them all.
    vote_grid = np.array(list(product(range(3), repeat=len(LABELERS))))
    votes = np.vstack([features[:, : len(LABELERS)], vote_grid]) - 1
    targets = np.where(
        votes.any(axis=1), _posterior(votes, accuracies), _UNVOTED_PROBABILITY
    )
    # Log-scale the counts so that frequent boilerplate doesn't outweigh rarer candidates.
    weights = np.log2(1 + np.append(counts, np.ones(len(vote_grid))))
    coefficients, intercept = fit_logistic(
        np.vstack([_design(features), _design(vote_grid)]), targets, weights, 0.01
    )
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist(), strict=True)), coefficients, intercept
    )


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by running EM on vote vectors and their counts.

    Assumes that labelers make independent errors and are better than chance. Rows with a single vote carry no
    information about accuracy and are ignored.
    """
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        posterior = _posterior(votes, accuracies)[:, None]
        expected_correct = counts @ (
            posterior * (votes > 0) + (1 - posterior) * (votes < 0)
        )
        estimates = (expected_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.clip(estimates, 0.55, 0.995)
    return accuracies


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``base``, classifier ``score``).

    Offsets are in code points and end-exclusive. Spans are sorted in ``KINDS`` order, then by start. Base spans are
    well-formed email addresses, IP addresses, card numbers and international phone numbers. They are always reported,
    even when two kinds overlap. Spans of other kinds need a score above ``threshold`` and are dropped if contained in
    another span. Null or empty texts have no spans. The id is only passed through, so it may be null or duplicated.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """

    def detect_spans(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            spans = [[]] * len(batch)
            for row, _, candidates in _candidates(batch["text"]):
                accepted = sorted(_select_spans(candidates, model, threshold))
                spans[row] = [
                    (KINDS[span.kind].name, span.start, span.end, span.is_base, score)
                    for span, score in accepted
                ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(_SPAN))}
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: int, end: int, base: boolean, score: double>>"
    return docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    ).mapInArrow(detect_spans, schema)


def redact(docs: DataFrame, model: SpanModel, threshold: float = 0.5) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Null texts stay null. No shuffle is required.
    """

    @arrow_udf("string")
    def redact_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch)
        ):
            redacted_texts = [None] * len(texts)
            for row, text, candidates in _candidates(texts):
                parts, cursor = [], 0
                for span, _ in _select_spans(candidates, model, threshold):
                    if span.start >= cursor:
                        parts += [
                            text[cursor : span.start],
                            f"[{KINDS[span.kind].name.upper()}]",
                        ]
                    cursor = max(cursor, span.end)
                redacted_texts[row] = "".join([*parts, text[cursor:]])
            yield pc.coalesce(pa.array(redacted_texts, texts.type), texts)

    return docs.withColumn("text", redact_udf(make_valid_utf8("text")))


def _candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[_Candidate]]]:
    """Yield the row index, text and candidate spans for each text with at least one candidate."""
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
        for trigger in {kind.trigger for kind in KINDS}
    }
    for row in np.flatnonzero(np.any(list(trigger_masks.values()), axis=0)):
        text = texts[row].as_py()
        candidates = [
            _Candidate(
                kind_index, start, end, _extract_features(kind_index, text, start, end)
            )
            for kind_index, kind in enumerate(KINDS)
            if trigger_masks[kind.trigger][row]
            for start, end in kind.candidates(text)
        ]
        if candidates:
            yield row, text, candidates


def _extract_features(kind: int, text: str, start: int, end: int) -> tuple[int, ...]:
    votes = (vote + 1 for vote in KINDS[kind].votes(text, start, end))
    adjacent_chars = (text[start - 1 : start].strip(), text[end : end + 1].strip())
    return (
        *votes,
        kind,
        min((end - start).bit_length(), 7),
        *(bool(char) + char.isalnum() for char in adjacent_chars),
    )


def _design(features: np.ndarray) -> np.ndarray:
    """Build the design matrix: one-hot encode the given features and add an indicator for whether any labeler voted."""
    design = np.zeros((len(features), sum(_FEATURE_VALUES) + 1))
    np.put_along_axis(design, features + _FIRST_COLUMNS[: features.shape[1]], 1, axis=1)
    design[:, -1] = (features[:, : len(LABELERS)] != 1).any(axis=1)
    return design


def _posterior(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def _select_spans(
    spans: list[_Candidate], model: SpanModel, threshold: float
) -> Iterator[tuple[_Candidate, float]]:
    """Yield the accepted spans of one text with their scores, ordered by start offset."""
    spans = sorted(spans, key=lambda span: (span.start, -span.end, span.kind))
    covered_until = 0
    for span, score in zip(
        spans,
        model.probabilities(np.array([span.features for span in spans])),
        strict=True,
    ):
        is_model_match = (
            not KINDS[span.kind].base and score > threshold and span.end > covered_until
        )
        if span.is_base or is_model_match:
            covered_until = max(covered_until, span.end)
            yield span, float(score)
