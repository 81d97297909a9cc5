"""Discover candidate join keys from the value overlap between columns."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from tallyweave.functions.columns import column
from tallyweave.plans.scratch import materialize

# Longer strings are shuffled as 32-byte SHA-256 digests, which are too long to collide with an unhashed string.
_MAX_UNHASHED_BYTES = 31


def find_join_key_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ordered pair of integer or string columns from different tables that share a value.

    ``from_column`` and ``to_column`` have the form ``table.column``. ``shared_values`` counts the distinct values in
    both, and ``containment`` divides that by the distinct count of ``from_column``. ``matched_rows`` counts the
    source rows with a match, and ``to_unique`` is true if the target has no duplicate values. A foreign key
    therefore has containment near 1 and a unique target.

    Nulls are ignored, integers of any width are compared numerically, and strings must match exactly. Each table is
    scanned once, and all columns are compared in one aggregation by value, where a hot value shuffles a row per task.
    """
    values = reduce(
        DataFrame.union,
        (_unpivot_values(name, table) for name, table in tables.items()),
    )
    counts = values.groupBy("number", "text", "table", "name").agg(
        count("*").alias("rows")
    )
    # The collected list is bounded: at most one entry per column for each value.
    columns_by_value = counts.groupBy("number", "text").agg(
        collect_list(struct("table", "name", "rows")).alias("holders")
    )
    column_pairs = columns_by_value.withColumn("one", explode("holders")).withColumn(
        "other", explode("holders")
    )
    is_self_pair = col("one") == col("other")
    pair_stats = materialize(
        column_pairs.filter(is_self_pair | (col("one.table") != col("other.table")))
        .groupBy(
            col("one.name").alias("from_column"), col("other.name").alias("to_column")
        )
        .agg(count("*").alias("shared_values"), F.sum("one.rows").alias("matched_rows"))
    )
    # Pairing a column with itself gives its distinct count and non-null row count.
    column_stats = pair_stats.filter(col("from_column") == col("to_column"))
    sources = column_stats.select("from_column", col("shared_values").alias("values"))
    targets = column_stats.select(
        "to_column", (col("shared_values") == col("matched_rows")).alias("to_unique")
    )
    containment = (col("shared_values") / col("values")).alias("containment")
    cross_table_pairs = pair_stats.filter(col("from_column") != col("to_column"))
    candidates = cross_table_pairs.join(sources, "from_column").join(
        targets, "to_column"
    )
    return candidates.select(
        "from_column",
        "to_column",
        "shared_values",
        containment,
        "matched_rows",
        "to_unique",
    )


def _unpivot_values(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot non-null integers and strings into rows of ``table``, column ``name`` and ``number`` or ``text``."""
    structs = []
    for field in df.schema:
        value = column(field.name)
        qualified_name = lit(f"{table_name}.{field.name}")
        if isinstance(field.dataType, IntegralType):
            structs.append(struct(qualified_name, value.cast("bigint"), lit(None)))
        elif isinstance(field.dataType, StringType):
            digest = when(
                octet_length(value) > _MAX_UNHASHED_BYTES, unhex(sha2(value, 256))
            )
            structs.append(
                struct(
                    qualified_name, lit(None), digest.otherwise(value.cast("binary"))
                )
            )
    struct_array = array(*structs).cast(
        "array<struct<name: string, number: bigint, text: binary>>"
    )
    return df.select(lit(table_name).alias("table"), inline(struct_array)).dropna(
        "all", subset=["number", "text"]
    )
