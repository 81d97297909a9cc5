"""Build SCD Type 2 history from a keyed table and run point-in-time (as-of) joins against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from tallyweave.functions.columns import column, filter_not_null
from tallyweave.operators.joins import inner_join
from tallyweave.plans.ranking import with_previous_non_null
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join


def version_history(changes: DataFrame, key: str, time_col: str) -> DataFrame:
    """Build one version per key and timestamp, taking the maximum non-null value of each remaining column.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), when the key's next version
    starts. The latest version has a null ``valid_to``. Rows with a null key or timestamp are ignored. The
    versions of a hot key are distributed across tasks.
    """
    value_cols = changes.drop(key, time_col).columns
    per_version = filter_not_null(changes, [key, time_col]).groupBy(
        column(key), column(time_col).alias("valid_from")
    )
    versions = per_version.agg(
        count("*"), *(F.max(column(name)).alias(name) for name in value_cols)
    )
    versions = versions.select(*map(column, [key, *value_cols]), "valid_from")
    return with_previous_non_null(
        versions, key, [desc("valid_from")], "valid_from", "valid_to"
    )


def join_as_of(
    records: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    hot_key_threshold: int = 16,
) -> DataFrame:
    """Join each record to the version in ``history`` that is valid at the record's timestamp.

    Unmatched records are dropped, including those with a null key or timestamp. Keys with up to
    ``hot_key_threshold`` versions use an inner join and a range filter. To avoid join fan-out on the remaining
    keys, their records and versions are sorted together and the versions are forward-filled. Both strategies
    produce the same rows.
    """
    event_time = column(time_col)
    records = filter_not_null(records, [key, time_col])
    version_counts = history.groupBy(column(key)).agg(count("*").alias("_versions"))
    hot_keys = materialize(
        version_counts.filter(col("_versions") > hot_key_threshold).drop("_versions")
    )
    joined = inner_join(
        records, lookup_join(history, hot_keys, [key], "left_anti"), key
    )
    joined = joined.filter(
        (event_time >= col("valid_from"))
        & (col("valid_to").isNull() | (event_time < col("valid_to")))
    )
    if hot_keys.isEmpty():
        return joined

    def build_events(df: DataFrame, timestamp_col: str, payload_col: str) -> DataFrame:
        payload = struct(*map(column, df.drop(key).columns)).alias(payload_col)
        return lookup_join(df, hot_keys, [key], "left_semi").select(
            column(key), column(timestamp_col).alias("_at"), payload
        )

    events = build_events(history, "valid_from", "_version").unionByName(
        build_events(records, time_col, "_record"), True
    )
    filled = with_previous_non_null(
        events, key, ["_at", col("_version").isNull()], "_version", "_in_force"
    )
    hot_matches = filled.filter(
        col("_record").isNotNull() & col("_in_force").isNotNull()
    )
    return joined.unionByName(
        hot_matches.select(column(key), "_record.*", "_in_force.*")
    )
