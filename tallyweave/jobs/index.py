"""Build the inverted index of a corpus and store it."""

from pyspark.sql import DataFrame

from tallyweave.operators.counting import article_word_counts
from tallyweave.operators.index import inverted_index
from tallyweave.plans.scratch import scratch_scope
from tallyweave.sources.publish import publish_table


def build_index(
    lines: DataFrame, output_path: str, block_size: int = 1000
) -> DataFrame:
    """Publish the index as a Parquet table in a new directory, and return it.

    The table is sorted by word and block, so a lookup reads only the row groups for the requested word.
    """
    with scratch_scope():
        return publish_table(
            inverted_index(article_word_counts(lines), block_size), output_path
        )
