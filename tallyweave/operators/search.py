"""Ranked search over articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    log1p,
)

from tallyweave.functions.text import words
from tallyweave.operators.counting import tokenize
from tallyweave.plans.ranking import top_per_group
from tallyweave.plans.scratch import materialize
from tallyweave.plans.sizes import fits_broadcast
from tallyweave.plans.skew import balanced_join, lookup_join


def ranked_search(
    lines: DataFrame, phrases: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``k`` articles per query by BM25, as ``phrase_id``, ``pos``, ``article_id`` and ``score``.

    Each query is the set of distinct words in a phrase. Scores are compared at six decimal places so that
    floating-point summation order can't affect the ranking. Ties are broken by lowest article id.
    """
    terms = phrases.select(
        "phrase_id", explode(array_distinct(words("phrase"))).alias("word")
    )
    counts = materialize(
        _term_frequencies(lines, terms if fits_broadcast(phrases) else None)
    )

    doc_lengths = counts.groupBy("article_id").agg(F.sum("tf").alias("length"))
    num_docs, avg_doc_length = doc_lengths.agg(count("*"), avg("length")).first()
    postings = counts.filter(col("word").isNotNull())
    doc_freq = count("*")
    idf = postings.groupBy("word").agg(
        log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )

    tf = col("tf")
    tf_weight = (
        tf * (k1 + 1) / (tf + k1 * (1 - b + b * col("length") / lit(avg_doc_length)))
    )
    weighted = lookup_join(postings, doc_lengths, ["article_id"]).select(
        "word", "article_id", tf_weight.alias("weight")
    )
    matches = balanced_join(weighted, materialize(terms.join(idf, "word")), ["word"])
    scores = matches.groupBy("phrase_id", "article_id").agg(
        F.sum(col("idf") * col("weight")).alias("score")
    )
    top_k = top_per_group(
        scores, ["phrase_id"], [F.round("score", 6).desc(), "article_id"], k
    )
    return top_k.select("phrase_id", "pos", "article_id", "score")


def _term_frequencies(lines: DataFrame, query_terms: DataFrame | None) -> DataFrame:
    """Compute ``tf`` per article and word.

    If given, ``query_terms`` must be small enough to broadcast, and all other words are grouped under a null word.
    """
    tokens = tokenize(
        lines.select("article_id", "line").filter(col("article_id").isNotNull())
    )
    if query_terms is not None:
        broadcast_terms = broadcast(
            query_terms.select(col("word").alias("term")).distinct()
        )
        joined = tokens.join(broadcast_terms, col("word") == col("term"), "left")
        tokens = joined.select("article_id", col("term").alias("word"))
    return tokens.groupBy("article_id", "word").agg(count("*").alias("tf"))
