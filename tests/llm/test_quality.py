"""Tests for quality and toxicity filtering. The documents, including low-quality and toxic text, are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm.quality import (
    CoTrainingConfig,
    drop_rejected,
    score_documents,
    train_quality_model,
)
from tallyweave.llm.quality_views import ViewClassifier, extract_views
from tallyweave.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def is_low_quality(doc_id: int) -> bool:
    return doc_id % 4 == 0


def is_toxic(doc_id: int) -> bool:
    return doc_id % 5 == 0


def document(doc_id: int) -> tuple:
    rng = random.Random(doc_id)
    words = generate_words(rng, rng.randint(30, 90)) + ["Numbskull"] * is_toxic(doc_id)
    text = "$$$ ".join(words[-8:] * 6) if is_low_quality(doc_id) else " ".join(words)
    return doc_id, text, "en", "spam" if is_low_quality(doc_id) else "news", len(text)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [*map(document, [*range(1_000), 1]), (None, None), (-1, "")]
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (doc_id, int(not is_low_quality(doc_id)), int(is_toxic(doc_id)))
        for doc_id in range(150)
    ]
    edge_case_rows = [
        rows[0],
        (1, 0, None),
        (150, None, None),
        (None, 1, 1),
        (10**9, 0, 0),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows + edge_case_rows, LABELS_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train_quality_model(
        docs, labels, training=CoTrainingConfig(max_labelled=120, pseudo_labels=100)
    )


def test_drops_only_low_quality_and_toxic_documents_from_unlabelled_data(
    spark, docs, model
):
    clean_rows = [
        document(doc_id)
        for doc_id in range(200, 1_000)
        if not is_low_quality(doc_id) and not is_toxic(doc_id)
    ]
    assert collect_multiset(
        drop_rejected(docs.filter("doc_id >= 200"), model)
    ) == collect_multiset(documents(spark, clean_rows))


def test_pseudo_labels_come_from_informative_views(model):
    views = {
        (label, name): view
        for label, label_model in model.models.items()
        for name, view in label_model.views.items()
    }
    pseudo_label_counts = {key: view.pseudo_labels for key, view in views.items()}
    assert pseudo_label_counts.pop(("toxic", "content")) < 20
    assert all(120 < count < 280 for count in pseudo_label_counts.values())


def test_model_is_independent_of_partitioning(docs, labels, model, as_if_large):
    retrained_model = train_quality_model(
        docs.repartition(5),
        labels,
        training=CoTrainingConfig(max_labelled=120, pseudo_labels=100),
    )
    original_scores, retrained_scores = (
        dict(
            score_documents(docs, quality_model)
            .select("doc_id", "toxic_score")
            .collect()
        )
        for quality_model in (model, retrained_model)
    )
    assert original_scores == pytest.approx(retrained_scores)


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = generate_text(3, 300_000)
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "\0", None, None, -5),
        (3, long_text),
        (4, f"{long_text} numbskull"),
    ]
    scores = score_documents(documents(spark, rows), model).collect()
    assert [row.doc_id for row in scores] == [None, 1, 1, 2, 3, 4]
    assert all(
        0 <= row.quality_score <= 1 and 0 <= row.toxic_score <= 1 for row in scores
    )
    assert scores[0][1:] == pytest.approx(scores[1][1:])
    assert scores[-1].toxic_score > 10 * scores[-2].toxic_score


@pytest.mark.parametrize(
    "rows, label_rows", [([], [(1, 1, 0)]), ([(1, "a")], []), ([(1, "a")], [(1, 0, 1)])]
)
def test_rejects_nothing_without_examples_of_both_classes(spark, rows, label_rows):
    docs = documents(spark, rows)
    model = train_quality_model(docs, spark.createDataFrame(label_rows, LABELS_SCHEMA))
    assert score_documents(docs, model).collect() == [(1, True, None, None)] * len(rows)


def predict_held_out(
    texts: list[str], targets: np.ndarray, train_size: int
) -> np.ndarray:
    """Fit a content-view classifier on the first ``train_size`` texts and return boolean predictions for the rest."""
    null_metadata = {
        name: pa.nulls(len(texts), pa.int64()) for name in ("lang", "source", "n_chars")
    }
    view = extract_views(pa.record_batch({"text": texts} | null_metadata))["content"]
    indices = np.arange(len(texts))
    classifier = ViewClassifier(
        view.take(indices[:train_size]), targets[:train_size], np.ones(train_size)
    )
    return classifier.log_odds(view.take(indices[train_size:])) > 0


def test_distinguishes_rare_toxic_words_from_benign_words_with_same_stem():
    rng = random.Random(0)
    targets = (np.arange(4_000) % 5 == 0).astype(int)
    suffixes = [
        [f"numbs{2 * rng.randrange(300) + target}" for _ in range(4)]
        for target in targets
    ]
    texts = [" ".join([*generate_words(rng, 40), *suffix]) for suffix in suffixes]
    assert np.mean(predict_held_out(texts, targets, 3_000) == targets[3_000:]) > 0.995


def test_predicts_no_positives_when_labels_are_independent_of_text():
    targets = (np.arange(2_000) % 10 == 0).astype(int)
    assert not predict_held_out(
        [generate_text(seed, 200) for seed in range(2_000)], targets, 1_500
    ).any()


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    docs, labels = (
        read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    scores_df = score_documents(
        docs, train_quality_model(docs, labels.filter("doc_id % 4 != 0"))
    )
    accuracy_exprs = (
        f"avg(int(({name}_score > 0.5) = ({name} = 1)))"
        for name in ("quality", "toxic")
    )
    quality_accuracy, toxic_accuracy = (
        scores_df.join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .selectExpr(*accuracy_exprs)
        .first()
    )
    assert quality_accuracy > 0.99 and toxic_accuracy > 0.985
