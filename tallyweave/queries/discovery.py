"""Queries that discover candidate join keys, misspellings and word associations."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import associations, spelling
from tallyweave.operators.counting import word_count
from tallyweave.operators.key_discovery import find_join_key_candidates
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.sources.publish import publish_table
from tallyweave.sources.tables import SCHEMAS, read_table

_KEYED_TABLES = (
    "text_lines",
    "articles",
    "line_edits",
    "left_records",
    "right_records",
    "word_weights",
    "lexicon",
)


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that share values across tables, with their containment ratio and whether the target is unique."""
    return find_join_key_candidates(
        {name: read_table(spark, data_dir, name) for name in _KEYED_TABLES}
    )


_COLUMN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' tab, '{table}.{name}' col, {dtype == 'string'} is_text, {name}::VARCHAR val FROM {table}"
    for table in _KEYED_TABLES
    for name, dtype in map(str.split, SCHEMAS[table].split(","))
    if dtype in ("int", "bigint", "string")
)

JOIN_KEY_DISCOVERY_SQL = f"""
WITH counts AS (
    SELECT tab, col, is_text, val, count(*) AS n,
        count(*) OVER (PARTITION BY col) AS distinct_values, max(count(*)) OVER (PARTITION BY col) AS most
    FROM ({_COLUMN_VALUES_SQL}) WHERE val IS NOT NULL GROUP BY tab, col, is_text, val
)
SELECT a.col AS from_column, b.col AS to_column, count(*) AS shared_values,
    count(*) / max(a.distinct_values) AS containment, sum(a.n)::BIGINT AS matched_rows, max(b.most) = 1 AS to_unique
FROM counts AS a JOIN counts AS b USING (is_text, val)
WHERE a.tab <> b.tab
GROUP BY a.col, b.col
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest for each word the most frequent correction that is one edit away and at least ten times as frequent."""
    return spelling.spelling_suggestions(
        word_count(read_table(spark, data_dir, "text_lines"))
    )


def word_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store frequent itemsets of words that share a line and return association rules with at least 50% confidence."""
    itemsets = associations.frequent_word_sets(
        read_table(spark, data_dir, "text_lines")
    )
    return associations.association_rules(
        publish_table(itemsets, new_scratch_path(spark, "frequent-sets"))
    )
