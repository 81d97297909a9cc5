"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Among the sampling rates that give each source its target word count, entropy balancing (Hainmueller, 2012)
selects those closest in relative entropy to using every document once. They have the form
``min(max_copies, exp(tilt * size))``, with one tilt per source, so rates change most for long documents and the
fewest documents are dropped or repeated. The tilts minimize the convex dual, whose gradient and diagonal Hessian are
sums over documents. Sources, tilts and rates stay in DataFrames; only single-row aggregates are collected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweave.llm.rows import one_row_per_key
from tallyweave.llm.words import WORD_PATTERN
from tallyweave.plans.ranking import with_running_total
from tallyweave.plans.scratch import LoopState, keeps_only_result, materialize
from tallyweave.plans.sizes import require_positive

Weights = Mapping[str | None, float] | Sequence[float]

_RELATIVE_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
_MAX_LARGE_SOURCES = 10_000


@keeps_only_result
def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute a sampling plan with one row per input row.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``rate``, ``copies`` and ``draw``.

    Sizes are word counts. ``budget`` times the total word count is split across sources by ``weights``: either a
    mapping, where missing sources get zero weight, or a sequence cycled over the sources in code point order, nulls
    last. Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight. A
    source's total ``taken`` differs from its target by at most half of one document.

    Null is treated as a regular source. Null or blank texts have size 0 and no copies. All rows count, including
    duplicates and rows with a null id. ``draw``, a hash of the row and ``seed``, drives all sampling and tie-breaking,
    so the result doesn't depend on partitioning. Texts are never truncated. Other columns are ignored, and empty
    input returns an empty plan.
    """
    require_positive("max_copies", max_copies)
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(budget, *weight_values) < 0:
        raise ValueError("give at least one weight, and no negative weight or budget")
    size = (
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("bigint")
        .alias("size")
    )
    key = _source_key(col("source")).alias("key")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", key, size, _sampling_hash(docs, seed).alias("draw")
        )
    )
    # Documents with the same source and size get the same rate, so the solver only needs their counts.
    histogram = materialize(
        doc_sizes.groupBy("key", "size").agg(
            F.sum("size").alias("words"), count("*").alias("rows")
        )
    )
    targets = _allocate_word_budget(
        _assign_source_weights(histogram, weights), budget, max_copies
    )
    return _sample_copies(
        doc_sizes, _solve_source_tilts(histogram, targets, max_copies), max_copies
    )


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Resample rows according to ``plan_mix``, numbering copies from 1 in ``copy_no`` (overwritten if present).

    Rows with the same id, source and text are deduplicated to one row, which receives their combined copy count.
    """
    plan = plan_mix(docs, weights, budget, max_copies, seed)
    copy_counts = plan.groupBy(concat_ws(" ", "doc_id", "draw").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    deduped = one_row_per_key(
        docs, concat_ws(" ", docs["doc_id"], _sampling_hash(docs, seed))
    )
    sampled = deduped.join(copy_counts.filter(col("copies") > 0), "key")
    exploded = sampled.select(
        "row", explode(sequence(lit(1), "copies")).alias("copy_no")
    )
    return exploded.select(
        col("row").withField("copy_no", col("copy_no")).alias("row")
    ).select("row.*")


def _source_key(source: Column) -> Column:
    """Build a non-null join key that preserves the source's sort order, with nulls last."""
    return coalesce(concat(lit("="), source.cast("string")), lit("null"))


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    return xxhash64(
        lit(seed), docs["doc_id"], _source_key(docs["source"]), docs["text"]
    )


def _sampling_rate(max_copies: int) -> Column:
    return when(
        col("size") > 0, least(exp(col("tilt") * col("size")), lit(max_copies))
    ).otherwise(0.0)


def _assign_source_weights(histogram: DataFrame, weights: Weights) -> DataFrame:
    weighted_mean = try_divide(
        F.sum(col("words").cast("double") * col("size")), F.sum("words")
    )
    sources = histogram.groupBy("key").agg(
        F.sum("rows").alias("source_rows"),
        F.sum("words").alias("source_size"),
        weighted_mean.alias("typical_size"),
    )
    if isinstance(weights, Mapping):
        source_keys = array(*(_source_key(lit(name)) for name in weights))
        weight_map = map_from_arrays(
            source_keys, lit([float(weight) for weight in weights.values()])
        )
        return materialize(
            sources.withColumn(
                "weight", coalesce(try_element_at(weight_map, "key"), lit(0.0))
            )
        )
    rank_input = sources.withColumns({"list": lit(0), "one": lit(1)})
    ranked = with_running_total(rank_input, "list", "key", "one", "place")
    weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return materialize(ranked.select(*sources.columns, weight.alias("weight")))


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources (water-filling)."""
    capacity = col("source_size") * max_copies
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(weight * scale, capacity))
        scale = next_scale


def _solve_source_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` by Newton's method, and add ``certain``, its word count with rates rounded down.

    The root is bracketed by 0 and the log of the source's overall rate. Steps that would leave the current bracket
    fall back to bisection, so the non-differentiable points at ``max_copies`` can't make the method cycle.
    """
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    log_rate = log(try_divide(target, "source_size"))
    initial_tilt = (
        when(target <= 0, float("-inf"))
        .when(target >= col("source_size") * max_copies, float("inf"))
        .otherwise(log_rate / col("typical_size"))
    )
    bracket = [
        least(log_rate, lit(0.0)).alias("low"),
        greatest(log_rate, lit(0.0)).alias("high"),
    ]
    static_cols = ["key", "source_rows", "source_size", "target"]

    def evaluate(sources: DataFrame) -> DataFrame:
        rate = _sampling_rate(max_copies)
        words = col("words")
        # A source with n words has fewer than sqrt(2n) distinct sizes, so even the largest won't skew this join.
        return (
            histogram.join(sources, "key")
            .groupBy(*sources.columns)
            .agg(
                F.sum(words * rate).alias("expected"),
                F.sum(when(rate < max_copies, words * rate * col("size"))).alias(
                    "hessian"
                ),
                F.sum(words * floor(rate)).alias("certain"),
            )
        )

    is_active = F.abs(expected - target) > _RELATIVE_TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton = tilt - try_divide(expected - target, "hessian")
    next_tilt = (
        when(~is_active, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    # Round to single precision to drop floating-point noise in the sums, which depends on task completion order.
    updated_cols = [
        next_tilt.cast("float").cast("double").alias("tilt"),
        low.alias("low"),
        high.alias("high"),
    ]
    state = LoopState(
        evaluate(
            targets.select(
                *static_cols,
                initial_tilt.cast("float").cast("double").alias("tilt"),
                *bracket,
            )
        )
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if state.table.filter(is_active).isEmpty():
            return state.table.select(*static_cols, "tilt", "certain")
        state.advance(evaluate(state.table.select(*static_cols, *updated_cols)))
    raise ArithmeticError(
        f"the rates didn't reach their targets in {_MAX_NEWTON_STEPS} steps"
    )


def _join_source_params(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join source parameters to documents, broadcasting those of large sources to avoid skew.

    The broadcast is bounded because at most n sources can each have 1/n of the rows.
    """
    total_rows = sources.agg(zeroifnull(F.sum("source_rows"))).first()[0]
    is_large = col("source_rows") >= total_rows / _MAX_LARGE_SOURCES
    large_sources = broadcast(sources.filter(is_large))
    small_source_docs = doc_sizes.join(large_sources, "key", "left_anti").join(
        sources.filter(~is_large), "key"
    )
    return doc_sizes.join(large_sources, "key").unionByName(small_source_docs)


def _sample_copies(
    doc_sizes: DataFrame, sources: DataFrame, max_copies: int
) -> DataFrame:
    """Assign each document ``floor(rate)`` copies, plus at most one more by Pareto sampling (Rosén, 1997).

    Documents are ranked by the odds ratio of a uniform draw to the fractional part of their rate, so their inclusion
    probability approximates that fraction. Extra copies are assigned in rank order for as long as they bring the
    source closer to its target.
    """
    with_rate = _join_source_params(doc_sizes, sources).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / 2**52
    fraction = col("rate") % 1
    odds_ratio = coalesce(
        try_divide(uniform * (1 - fraction), (1 - uniform) * fraction),
        lit(float("inf")),
    )
    with_sort_key = with_rate.withColumn(
        "turn", struct(odds_ratio.alias("odds_ratio"), "draw")
    )
    with_cumulative_size = with_running_total(
        with_sort_key, "key", "turn", "size", "served"
    )
    reduces_error = col("certain") + col("served") - col("size") / 2 < col("target")
    copies = floor("rate") + ((fraction > 0) & reduces_error).cast("int")
    sampled_words = (copies * col("size")).alias("taken")
    plan = with_cumulative_size.withColumn("copies", copies)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
        "draw",
    )
