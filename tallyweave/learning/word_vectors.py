"""Word embeddings from co-occurrence counts.

The text is aggregated once into a positive pointwise mutual information (PPMI) matrix. The embeddings are its rows
projected onto its leading singular vectors (Levy and Goldberg, 2014), which are computed by randomized subspace
iteration (Halko et al., 2011). Both the matrix and the basis are stored as DataFrames, and the basis is
orthonormalized using its small Gram matrix.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyweave.learning.factors import gram, map_vectors, random_vector
from tallyweave.learning.matrix import CountMatrix
from tallyweave.operators.counting import word_count
from tallyweave.operators.sequences import cooccurrence_counts
from tallyweave.plans.scratch import LoopState, keeps_only_result, materialize


@keeps_only_result
def learn_vectors(
    lines: DataFrame,
    dimensions: int = 48,
    distance: int = 3,
    min_count: int = 5,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return ``word``, ``cnt`` and a unit ``vector`` for each word that occurs at least ``min_count`` times.

    A word with no positive PMI with any vocabulary word within ``distance`` positions gets a zero vector.
    """
    vocabulary = materialize(word_count(lines).filter(col("cnt") >= min_count))
    initial_basis = vocabulary.select(
        "word", random_vector("word", dimensions, seed, lambda x: x - 0.5)
    )
    unigram_probs = vocabulary.select(
        "word", col("cnt") / vocabulary.agg(F.sum("cnt")).scalar()
    )
    with CountMatrix(
        materialize(cooccurrence_counts(lines, distance, min_count=1)), unigram_probs
    ) as matrix:
        project = partial(
            matrix.product, width=dimensions, weigh=partial(_compute_ppmi, matrix.total)
        )
        embeddings = LoopState(project(initial_basis))
        for _ in range(iterations):
            embeddings.advance(project(_orthonormalize(embeddings.table, dimensions)))
    vectors = vocabulary.join(
        map_vectors(embeddings.table, unit_length), "word", "left"
    )
    return vectors.withColumn(
        "vector", coalesce("vector", lit([0.0] * dimensions)).cast("array<float>")
    )


def unit_length(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def _compute_ppmi(
    all_pairs: float, counts: np.ndarray, shares: np.ndarray, other_shares: np.ndarray
) -> np.ndarray:
    """Compute the PPMI of word pairs from their co-occurrence counts and each word's unigram probability."""
    return np.maximum(np.log(counts / (2 * all_pairs * shares * other_shares)), 0)


def _orthonormalize(factor: DataFrame, width: int) -> DataFrame:
    """Return orthonormal columns with the same span. If the factor is rank-deficient, the extra columns are zero."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram(factor, width))
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-12 * eigenvalues.max(), eigenvalues, np.inf)
    )
    return map_vectors(factor, lambda rows: rows @ (eigenvectors / singular_values))
