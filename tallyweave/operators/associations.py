"""Mine frequent itemsets and association rules from words that co-occur in a line.

Itemsets grow one word at a time, from the least to the most frequent. Each itemset is stored with its projected
database: the suffixes of the lines that contain it, pruned to the words that can still extend it. Identical suffixes
are aggregated into one weighted row. Starting with the least frequent words keeps the suffixes of the most frequent
ones short, and an itemset's lines are never collected in a single task.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    zeroifnull,
)

from tallyweave.functions.text import words
from tallyweave.plans.ranking import with_position
from tallyweave.plans.scratch import LoopState, keeps_only_result, materialize
from tallyweave.plans.skew import join_word_totals, lookup_join


@keeps_only_result
def frequent_word_sets(
    lines: DataFrame, min_support: int = 10, one_in: int = 1_000
) -> DataFrame:
    """Find word sets of any size that occur in at least ``min_support`` lines and at least 1 / ``one_in`` of all lines.

    Each row has the itemset's sorted ``words``, its ``support``, and the total number of ``lines`` that contain a word.
    """
    tokenized = lines.select(
        sort_array(array_distinct(words("line"))).alias("words")
    ).filter(size("words") > 0)
    baskets = tokenized.groupBy("words").agg(count("*").alias("weight"))
    baskets = materialize(baskets.withColumn("basket", monotonically_increasing_id()))
    total_lines = baskets.agg(zeroifnull(F.sum("weight"))).first()[0]
    support = F.sum("weight").alias("support")
    is_frequent = col("support") >= max(min_support, -(-total_lines // one_in))

    basket_words = baskets.select("basket", "weight", explode("words").alias("word"))
    frequent_words = materialize(
        basket_words.groupBy("word").agg(support).filter(is_frequent)
    )
    items = materialize(
        with_position(frequent_words.orderBy("support", "word"), "item")
    )
    by_basket = join_word_totals(basket_words, items, "word", "support").groupBy(
        "basket", "weight"
    )
    empty_set = array().cast("array<bigint>").alias("set")
    suffixes = LoopState(
        _extend_itemsets(
            by_basket.agg(empty_set, sort_array(collect_list("item")).alias("rest"))
        )
    )

    itemsets_by_size = [items.select(array("item").alias("set"), "support")]
    while not suffixes.table.isEmpty():
        candidates = suffixes.table.select(
            "set", "weight", explode("rest").alias("item")
        )
        frequent = materialize(
            candidates.groupBy("set", "item").agg(support).filter(is_frequent)
        )
        itemsets_by_size.append(
            frequent.select(array_append("set", col("item")), "support")
        )
        items_by_prefix = frequent.groupBy("set").agg(
            collect_list("item").alias("items")
        )
        extensions = materialize(items_by_prefix.filter(size("items") > 1))
        extendable = lookup_join(suffixes.table, extensions, ["set"])
        suffixes.advance(
            _extend_itemsets(
                extendable.withColumn(
                    "rest", sort_array(array_intersect("rest", "items"))
                )
            )
        )

    members = materialize(
        reduce(DataFrame.union, itemsets_by_size).withColumn("item", explode("set"))
    )
    by_itemset = lookup_join(members, items.select("item", "word"), ["item"]).groupBy(
        "set", "support"
    )
    itemsets = by_itemset.agg(sort_array(collect_list("word")).alias("words"))
    return itemsets.select(
        "words", "support", lit(total_lines).cast("bigint").alias("lines")
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Generate association rules from the output of ``frequent_word_sets``.

    ``premise`` is the antecedent, as space-separated words, and ``word`` is the consequent. ``support`` is their joint
    support, ``confidence`` is that divided by the antecedent's support, and ``lift`` is the confidence divided by the
    fraction of lines that contain the consequent.
    """
    antecedent = array_join(array_except("words", array("word")), " ")
    candidates = (
        itemsets.filter(size("words") > 1)
        .withColumn("word", explode("words"))
        .withColumn("premise", antecedent)
    )
    antecedents = itemsets.select(
        array_join("words", " ").alias("premise"),
        col("support").alias("premise_support"),
    )
    consequents = (
        itemsets.filter(size("words") == 1)
        .select(col("words")[0], "support")
        .toDF("word", "word_support")
    )
    confidence = col("support") / col("premise_support")
    confident_rules = lookup_join(candidates, antecedents, ["premise"]).filter(
        confidence >= min_confidence
    )
    lift = (confidence * col("lines") / col("word_support")).alias("lift")
    rules = lookup_join(confident_rules, consequents, ["word"])
    return rules.select(
        "premise", "word", "support", confidence.alias("confidence"), lift
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each ``set`` with each item of its ``rest`` suffix. The items after that one become the new suffix."""
    exploded = suffixes.select("*", posexplode("rest").alias("place", "item"))
    exploded = exploded.filter(col("place") + 1 < size("rest"))
    suffix = F.slice("rest", col("place") + 2, size("rest")).alias("rest")
    return exploded.groupBy(array_append("set", col("item")).alias("set"), suffix).agg(
        F.sum("weight").alias("weight")
    )
