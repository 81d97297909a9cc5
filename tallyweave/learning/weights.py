"""L2-normalized TF-IDF vectors for articles."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, log1p, sqrt

from tallyweave.learning.matrix import CountMatrix
from tallyweave.operators.keywords import with_document_frequency
from tallyweave.plans.scratch import materialize


class TfidfMatrix(CountMatrix):
    """An article-word TF-IDF matrix. ``ids`` holds every ``article_id``, even if all its words are filtered out."""

    def __init__(self, counts: DataFrame, norms: DataFrame, idf: DataFrame):
        super().__init__(counts, norms, idf)
        self.ids = norms.select("article_id")

    def sums(self, factor: DataFrame, width: int) -> DataFrame:
        """Return the TF-IDF-weighted sum of article vectors per word, or of word vectors per article."""
        return self.product(
            factor, width, lambda count, norm, idf: (1 + np.log(count)) * idf / norm
        )


def compute_tfidf(
    article_counts: DataFrame, min_articles: int = 1, max_share: float = 1.0
) -> TfidfMatrix:
    """Build the TF-IDF matrix with weights (1 + ln cnt) ln(1 + articles / df), L2-normalized per article.

    Norms cover all words, but the matrix keeps only those that occur in at least ``min_articles`` and at most
    ``max_share`` of the articles. Weights take far more space than counts, so they are computed on the fly.
    ``article_counts`` is read several times and should be materialized.
    """
    counts = article_counts.select("article_id", "word", "cnt")
    idf = log1p(col("articles") / col("df"))
    norm = sqrt(F.sum(F.pow((1 + log("cnt")) * idf, 2))).alias("length")
    norms = materialize(
        with_document_frequency(counts)
        .groupBy("article_id")
        .agg(norm)
        .dropna(subset="article_id")
    )
    doc_freqs = counts.groupBy("word").agg(
        F.count("*").alias("df"), lit(norms.count()).alias("articles")
    )
    vocabulary = doc_freqs.filter(
        col("df").between(min_articles, max_share * col("articles"))
    )
    return TfidfMatrix(counts, norms, vocabulary.select("word", idf))
