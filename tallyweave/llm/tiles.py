"""Partition arbitrarily large groups into bounded-size tiles for pairwise comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join


def assign_comparison_tiles(
    members: DataFrame, group_col: str, id_col: str, block_rows: int
) -> DataFrame:
    """Replicate each row of a materialized table to every ``tile`` pairing its ``block`` with an ``opposite`` block.

    Rows in the same subgroup (``party``, which may be null) don't need to be compared, and pairs within a group's
    largest subgroup are skipped. All other pairs are covered. Rows outside the largest subgroup are hashed into the
    first (minor) blocks, and rows inside it into the later (major) blocks. Each tile pairs a minor block with itself
    or a later block. The output is therefore linear in size for a huge subgroup with a few other rows, and empty for
    a group with a single subgroup.
    """
    per_group = members.groupBy(group_col, "party").count().groupBy(group_col)
    layouts = per_group.agg(
        max_by("party", struct("count", "party")).alias("largest"),
        ceil(F.max("count") / block_rows).alias("inside"),
        ceil((F.sum("count") - F.max("count")) / block_rows).alias("outside"),
    )
    in_largest = col("party").eqNullSafe(col("largest"))
    n_major = col("inside")
    n_minor = col("outside")
    block = when(in_largest, n_minor + pmod(F.hash(id_col), n_major)).otherwise(
        pmod(F.hash(id_col), n_minor)
    )
    paired_block = explode(
        sequence(lit(0), when(in_largest, n_minor).otherwise(n_minor + n_major) - 1)
    )
    with_layout = lookup_join(
        members, materialize(layouts.filter(n_minor > 0)), [group_col]
    )
    replicated = with_layout.select(
        *members.columns, block.alias("block"), paired_block.alias("opposite")
    )
    return replicated.withColumn(
        "tile",
        xxhash64(group_col, least("block", "opposite"), greatest("block", "opposite")),
    )
