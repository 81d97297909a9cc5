"""Count the words in text files and write sorted ``word TAB count`` lines."""

from pyspark.sql import SparkSession

from tallyweave.operators.counting import word_count
from tallyweave.operators.layout import partition_by_key
from tallyweave.sources.key_values import write_key_values
from tallyweave.sources.text import read_lines


def word_count_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_partitions: int | None = None,
) -> None:
    """Count every word under ``input_path`` and publish the counts to the new directory ``output_path``.

    By default the output files, concatenated in name order, are globally sorted by the word's UTF-8 bytes. With
    ``num_partitions`` the words are hash partitioned into that many files, each sorted; 1 gives a single sorted file.
    """
    counts = word_count(read_lines(spark, input_path))
    sorted_counts = (
        counts.orderBy("word")
        if num_partitions is None
        else partition_by_key(counts, num_partitions)
    )
    write_key_values(sorted_counts, output_path)
