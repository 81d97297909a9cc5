"""Test that salted plans return complete results when shuffle output is lost after some tasks have read it."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, monotonically_increasing_id, reflect, when

from tallyweave import inner_join, sort_by_key
from tests.support import collect_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    """Return skewed rows whose order changes on each recomputation, like shuffle output."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("k")
    random_value = reflect(lit("java.lang.Math"), lit("random")).alias("chance")
    return (
        spark.range(600, numPartitions=4)
        .select(key, "id", random_value)
        .sortWithinPartitions("chance")
        .drop("chance")
    )


def collect_with_shuffle_loss(df) -> Counter:
    """Read the first partition, drop all shuffle output to simulate executor loss, then read the rest."""
    row_iterator = df.toLocalIterator()
    first_row = next(row_iterator)
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    return Counter(map(tuple, [first_row, *row_iterator]))


def test_order_dependent_salt_gives_wrong_results_after_shuffle_loss(rows):
    salted = (
        rows.withColumn("salt", monotonically_increasing_id())
        .repartition(8, "salt")
        .drop("salt")
    )
    assert collect_with_shuffle_loss(salted) != collect_multiset(rows)


def test_salted_join_recovers_from_shuffle_loss(spark, rows):
    right_df = spark.range(100).toDF("k")
    assert collect_with_shuffle_loss(
        inner_join(rows, right_df, "k")
    ) == collect_multiset(rows.join(right_df, "k"))


def test_salted_sort_recovers_from_shuffle_loss(rows):
    assert collect_with_shuffle_loss(sort_by_key(rows, "k")) == collect_multiset(rows)
