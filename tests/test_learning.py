"""Test that the models recover known structure from synthetic text and handle very small inputs."""

import json
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.learning import naive_bayes
from tallyweave.learning.clusters import (
    cluster_articles,
    assign_clusters,
    compute_tfidf,
)
from tallyweave.learning.factors import as_list_array
from tallyweave.learning.neighbours import with_similar_words
from tallyweave.learning.themes import discover_themes
from tallyweave.learning.word_vectors import learn_vectors, unit_length
from tallyweave.operators.counting import article_word_counts
from tallyweave.plans.scratch import materialize
from tallyweave.queries import learning
from tallyweave.sources.tables import read_table
from tests.support import collect_multiset, count_words, shuffled_bytes, make_lines_df

LINES = "article_id long, line string"
LABELS = "article_id long, topic string"
TOPICS = ["fish", "star", "tree"]
ARTICLE_IDS = range(150)


def topic_of(article_id: int) -> str:
    return TOPICS[article_id % len(TOPICS)]


def compute_cluster_purity(assignments: dict[int, int]) -> float:
    """Return the fraction of articles whose topic is the most common one in their cluster."""
    topic_counts = Counter(
        (cluster, topic_of(article)) for article, cluster in assignments.items()
    )
    return sum(
        max(topic_counts[cluster, topic] for topic in TOPICS)
        for cluster in set(assignments.values())
    ) / len(assignments)


@pytest.fixture(scope="module")
def lines(spark):
    """Generate articles that sample words equally from a shared vocabulary and a topic-specific one."""
    rng = random.Random(5)

    def generate_line(article: int) -> str:
        return " ".join(
            f"{rng.choice(['glue', topic_of(article)])}{rng.randrange(20)}"
            for _ in range(12)
        )

    rows = [
        (article, generate_line(article)) for article in ARTICLE_IDS for _ in range(4)
    ]
    return spark.createDataFrame(
        [*rows, (None, "fish1 fish2"), (900, None), (901, " ")], LINES
    )


@pytest.fixture
def many_counts(spark, configure):
    """Materialize counts for 1,000 articles of about 400 words each, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cells = spark.range(800_000).filter("pmod(xxhash64(id), 2) = 0")
    return materialize(
        cells.selectExpr(
            "id DIV 800 AS article_id", "string(id % 800) AS word", "1 + id % 3 AS cnt"
        )
    )


def test_naive_bayes_classifies_held_out_articles(spark, tmp_path, lines):
    labels = spark.createDataFrame(
        [(article, topic_of(article)) for article in ARTICLE_IDS[:30]], LABELS
    )
    naive_bayes.train(article_word_counts(lines), labels, str(tmp_path / "model"))
    held_out = article_word_counts(lines.filter("article_id >= 30"))
    predicted = naive_bayes.classify(held_out, str(tmp_path / "model")).select(
        "article_id", "predicted"
    )
    assert dict(predicted.collect()) == {
        article: topic_of(article) for article in ARTICLE_IDS[30:]
    }


def test_naive_bayes_can_predict_from_prior_alone_and_breaks_ties_by_topic_order(
    spark, tmp_path
):
    rows = [(1, "x"), (2, "y"), (3, "z " * 50 + "w"), (4, "w"), (5, "unknown")]
    counts = article_word_counts(spark.createDataFrame(rows, LINES))
    naive_bayes.train(
        counts,
        spark.createDataFrame([(1, "b"), (2, "a"), (3, "B")], LABELS),
        str(tmp_path / "model"),
    )
    results = {
        article: result
        for article, *result in naive_bayes.classify(
            counts, str(tmp_path / "model")
        ).collect()
    }
    assert results[4] == ["a", pytest.approx(math.log(1 / 3 * 1 / 5))]
    assert results[5] == ["B", pytest.approx(math.log(1 / 3))]


def reference_gain(counts: list[tuple], assignments: dict) -> float:
    articles = sorted(assignments)
    word_index = {word: i for i, word in enumerate({row[1] for row in counts})}
    matrix = np.zeros((len(articles), len(word_index)))
    for article, word, count in counts:
        matrix[articles.index(article), word_index[word]] = 1 + math.log(count)
    matrix *= np.log1p(len(articles) / np.count_nonzero(matrix, axis=0))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    def compute_sse(rows: np.ndarray) -> float:
        return ((rows - rows.mean(axis=0)) ** 2).sum()

    within_cluster_sse = sum(
        compute_sse(matrix[[assignments[article] == cluster for article in articles]])
        for cluster in set(assignments.values())
    )
    return (len(articles) - 8) / (len(articles) - 1) * compute_sse(
        matrix
    ) - within_cluster_sse


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_cluster_gain_is_comparable_to_label_gain_on_sample_data(
    spark, data_root, tmp_path, scale
):
    counts = article_word_counts(
        read_table(spark, str(data_root / scale), "text_lines")
    )
    articles = read_table(spark, str(data_root / scale), "articles")
    report = cluster_articles(counts, articles, str(tmp_path / "clusters"))
    clusters = dict(spark.read.parquet(str(tmp_path / "clusters")).collect())
    rows = counts.collect()
    assert clusters.keys() == {row.article_id for row in rows} and set(
        clusters.values()
    ) <= set(range(8))

    topics = dict(articles.select("article_id", "topic").dropna().collect())
    topic_counts = Counter(topics[article] for article in clusters if article in topics)
    top_topics = sorted(
        topic_counts, key=lambda topic: (-topic_counts[topic], topic.encode())
    )[:7]
    labels = {
        article: topics.get(article) if topics.get(article) in top_topics else None
        for article in clusters
    }
    assert report == pytest.approx(
        {
            "cluster_gain": reference_gain(rows, clusters),
            "label_gain": reference_gain(rows, labels),
        }
    )
    assert report == json.loads((tmp_path / "clusters" / "_report.json").read_text())
    assert report["cluster_gain"] > report["label_gain"] / 2


def test_clustering_separates_synthetic_topics_without_labels(spark, tmp_path, lines):
    cluster_articles(
        article_word_counts(lines),
        spark.createDataFrame([], LABELS),
        str(tmp_path / "clusters"),
    )
    assert (
        compute_cluster_purity(
            dict(spark.read.parquet(str(tmp_path / "clusters")).collect())
        )
        > 0.95
    )


def test_clustering_is_independent_of_partition_count(lines, configure):
    def run_clustering(num_partitions: int):
        configure(
            {
                "spark.sql.shuffle.partitions": str(num_partitions),
                "spark.sql.adaptive.enabled": "false",
            }
        )
        return collect_multiset(
            assign_clusters(
                compute_tfidf(article_word_counts(lines.repartition(num_partitions))),
                passes=3,
            )
        )

    assert run_clustering(2) == run_clustering(5)


def test_clustering_and_gain_report_shuffle_few_bytes_per_row(
    spark, tmp_path, many_counts
):
    bytes_before = shuffled_bytes(spark)
    cluster_articles(
        many_counts,
        spark.createDataFrame([(1, "x")], LABELS),
        str(tmp_path / "clusters"),
    )
    assert shuffled_bytes(spark) - bytes_before < 20 * many_counts.count()
    assert spark.read.parquet(str(tmp_path / "clusters")).count() == 1000


def test_clustering_handles_fewer_articles_than_clusters_and_no_shared_words(
    spark, tmp_path
):
    counts = article_word_counts(
        spark.createDataFrame([(1, "a"), (2, "b"), (3, "c c")], LINES)
    )
    cluster_articles(
        counts, spark.createDataFrame([(1, "x")], LABELS), str(tmp_path / "clusters")
    )
    assert dict(spark.read.parquet(str(tmp_path / "clusters")).collect()).keys() == {
        1,
        2,
        3,
    }


def test_topic_model_recovers_synthetic_topics(spark, lines):
    counts = article_word_counts(
        lines.union(spark.createDataFrame([(902, "nothing shared")], LINES))
    )
    mixtures, top_words = {}, set()
    for row in discover_themes(counts, k=3, max_share=0.5).described_mixes().collect():
        mixtures.setdefault(row.article_id, {})[row.theme_no] = row.share
        top_words.add(tuple(row.main_words))
    assert mixtures.pop(902) == pytest.approx(dict.fromkeys(range(3), 1 / 3))
    assert {
        article: sum(mixture.values()) for article, mixture in mixtures.items()
    } == pytest.approx(dict.fromkeys(ARTICLE_IDS, 1))
    assert (
        compute_cluster_purity(
            {
                article: max(mixture, key=mixture.get)
                for article, mixture in mixtures.items()
            }
        )
        > 0.95
    )
    assert sorted([word[:4] for word in words] for words in top_words) == [
        [topic] * 10 for topic in TOPICS
    ]


def test_topic_model_shuffles_few_bytes_per_row(spark, many_counts):
    bytes_before = shuffled_bytes(spark)
    assert (
        discover_themes(many_counts, max_share=1.0, passes=2).mixes.count() == 8 * 1000
    )
    assert shuffled_bytes(spark) - bytes_before < 12 * many_counts.count()


def test_word_at_min_document_frequency_has_positive_weight_in_large_corpus(spark):
    background_counts = spark.range(400_000).selectExpr(
        "id DIV 100 AS article_id", "string(id % 7919) AS word", "1L AS cnt"
    )
    rare_counts = spark.createDataFrame(
        [
            *((article, "thrice", 1) for article in range(3)),
            (1, "twice", 1),
            (2, "twice", 1),
        ]
    )
    words = {
        row.word
        for row in discover_themes(background_counts.union(rare_counts), passes=1)
        .weights.filter("weight > 0")
        .collect()
    }
    assert len(words) == 7919 + 1 and "thrice" in words


def test_frequent_words_get_vectors_with_high_neighbour_recall(spark, data_root):
    lines = read_table(spark, str(data_root / "sf0.01"), "text_lines")
    rows = with_similar_words(learn_vectors(lines), words_per_cell=32).collect()
    counts = count_words(row.line for row in lines.collect())
    assert sorted(row.word for row in rows) == sorted(
        word for word, count in counts.items() if count >= 5
    )
    vectors = np.array([row.vector for row in rows])
    cosines = vectors @ vectors.T - 2 * np.eye(len(rows))
    exact_neighbours = [
        {rows[i].word for i in np.argsort(-scores)[:10] if scores[i] > 0}
        for scores in cosines
    ]
    assert sum(
        len(expected.intersection(row.similar_words))
        for expected, row in zip(exact_neighbours, rows)
    ) > 0.9 * sum(map(len, exact_neighbours))


def test_similar_words_share_topic_and_are_exact_nearest_neighbours(lines):
    rows = with_similar_words(learn_vectors(lines, dimensions=8), k=5).collect()
    vectors = {row.word: np.array(row.vector) for row in rows}
    assert len(vectors) == 80
    for row in rows:
        cosines = {word: vector @ vectors[row.word] for word, vector in vectors.items()}
        assert cosines.pop(row.word) == pytest.approx(1, abs=1e-5)
        assert row.similarities == pytest.approx(
            sorted(cosines.values(), reverse=True)[:5], abs=1e-5
        )
        assert row.similarities == pytest.approx(
            [cosines[word] for word in row.similar_words], abs=1e-5
        )
        assert row.word.startswith("glue") or {
            word[:4] for word in row.similar_words
        } == {row.word[:4]}


def test_vectors_are_not_shuffled_once_per_probed_cell(spark):
    points = unit_length(np.random.default_rng(0).normal(size=(2000, 48))).astype(
        np.float32
    )
    vectors = spark.createDataFrame(
        pa.table({"word": list(map(str, range(2000))), "vector": as_list_array(points)})
    )
    bytes_before = shuffled_bytes(spark)
    rows = with_similar_words(vectors, words_per_cell=16).collect()
    assert shuffled_bytes(spark) - bytes_before < 15 * points.nbytes
    exact_neighbours = np.argsort(-points @ points.T)[:, 1:11]
    assert (
        sum(
            len(set(map(int, row.similar_words)) & set(exact_neighbours[int(row.word)]))
            for row in rows
        )
        > 0.9 * exact_neighbours.size
    )


def test_word_without_cooccurrences_has_no_neighbours(spark):
    (row,) = with_similar_words(
        learn_vectors(make_lines_df(spark, ["alone"] * 5 + ["rare"]), dimensions=2)
    ).collect()
    assert tuple(row) == ("alone", 5, [0.0, 0.0], [], [])


@pytest.mark.parametrize(
    "query", [learning.article_clusters, learning.topic_model, learning.word_vectors]
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, query):
    rows = query(spark, awkward_dir).collect()
    assert rows and not any(value is None for row in rows for value in row)
    assert query(spark, empty_dir).isEmpty()
