"""Topic modelling by non-negative matrix factorization (NMF) of a corpus's TF-IDF matrix.

The article-word matrix is approximated by the product of non-negative article-theme and word-theme factors, both
stored as DataFrames. Each alternating least squares iteration updates them in turn, over all articles and words.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tallyweave.learning.factors import column_sums, gram, map_vectors, random_vector
from tallyweave.learning.weights import compute_tfidf
from tallyweave.plans.ranking import top_per_group
from tallyweave.plans.scratch import LoopState, materialize

_COORDINATE_DESCENT_ITERATIONS = 10


@dataclass(frozen=True)
class Themes:
    """A fitted topic model.

    ``weights`` holds the probability ``weight`` of each ``word`` per ``theme_no``. ``words`` holds each theme's top
    words, ranked by ``pos``. ``mixes`` holds ``article_id``, ``theme_no`` and ``share``; shares sum to 1 per article.
    """

    weights: DataFrame
    words: DataFrame
    mixes: DataFrame

    def described_mixes(self) -> DataFrame:
        """Return ``mixes`` with each theme's top words added as ``main_words``."""
        ranked = sort_array(collect_list(struct("pos", "word")))
        words_by_theme = self.words.groupBy("theme_no").agg(
            ranked["word"].alias("main_words")
        )
        joined = self.mixes.join(broadcast(words_by_theme), "theme_no", "left")
        main_words = coalesce("main_words", array()).alias("main_words")
        return joined.select("article_id", "theme_no", "share", main_words)


def discover_themes(
    article_counts: DataFrame,
    k: int = 8,
    top_n: int = 10,
    min_articles: int = 3,
    max_share: float = 0.2,
    passes: int = 8,
    seed: int = 0,
) -> Themes:
    """Fit ``k`` themes and compute each article's theme mixture.

    The vocabulary is limited to words that occur in at least ``min_articles`` and at most ``max_share`` of the
    articles, since rarer and more frequent words are not discriminative. Articles with no such words get a uniform
    mixture. Article vectors are L2-normalized so that one very long article cannot dominate a theme. Randomness is
    derived from hashes of the ID.
    """
    tfidf = compute_tfidf(materialize(article_counts), min_articles, max_share)
    article_ids = tfidf.ids

    def solve_factor(fixed_factor: DataFrame) -> DataFrame:
        return map_vectors(
            tfidf.sums(fixed_factor, k), partial(_solve_nnls, gram(fixed_factor, k))
        )

    article_factor = LoopState(
        article_ids.select(
            "article_id", random_vector("article_id", k, seed, lambda x: x**4)
        )
    )
    with tfidf:
        word_factor = LoopState(solve_factor(article_factor.table))
        for _ in range(passes):
            article_factor.advance(solve_factor(word_factor.table))
            word_factor.advance(solve_factor(article_factor.table))

    theme_totals = lit(column_sums(word_factor.table, k))
    probabilities = zip_with(
        "vector", theme_totals, lambda x, total: zeroifnull(try_divide(x, total))
    )
    word_weights = word_factor.table.select(
        "word", posexplode(probabilities).alias("theme_no", "weight")
    )
    top_words = top_per_group(
        word_weights.filter(col("weight") > 0),
        ["theme_no"],
        [desc("weight"), "word"],
        top_n,
    )
    mixtures = article_factor.table.withColumn(
        "mix", zip_with("vector", theme_totals, lambda x, total: x * total)
    )
    return Themes(
        word_weights,
        top_words,
        _explode_theme_mixtures(article_ids.join(mixtures, "article_id", "left"), k),
    )


def _solve_nnls(normal: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve the normal equations for each row of ``targets`` subject to x >= 0, using coordinate descent."""
    solutions = np.maximum(targets @ np.linalg.pinv(normal, 1e-9), 0)
    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        for i in np.flatnonzero(normal.diagonal() > 1e-12):
            step = (targets[:, i] - solutions @ normal[i]) / normal[i, i]
            solutions[:, i] = np.maximum(solutions[:, i] + step, 0)
    return solutions


def _explode_theme_mixtures(articles: DataFrame, k: int) -> DataFrame:
    """Normalize ``mix`` to sum to 1 and explode it to one row per theme. Null or all-zero mixtures become uniform."""
    total = aggregate("mix", lit(0.0), lambda acc, x: acc + x)
    shares = when(total > 0, transform("mix", lambda x: x / total)).otherwise(
        lit([1 / k] * k)
    )
    return articles.select("article_id", posexplode(shares).alias("theme_no", "share"))
