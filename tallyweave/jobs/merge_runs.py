"""Merge the text output of multiple word count runs into one set of sorted count files."""

from pyspark.sql import DataFrame

from tallyweave.operators.count_runs import (
    invalid_lines,
    latest_run_lines,
    merge_count_lines,
    unfinished_corpora,
)
from tallyweave.plans.scratch import materialize
from tallyweave.sources.key_values import write_parts
from tallyweave.sources.publish import QUARANTINE, new_output_folder

UNFINISHED_TABLE = "_unfinished"


def merge_count_files(run_lines: DataFrame, output_path: str) -> DataFrame:
    """Sum counts from each corpus's latest completed run and publish sorted ``word TAB count`` text to a new directory.

    Two Parquet tables in the directory record what was excluded: ``_quarantine`` contains the invalid lines from those
    runs, and ``_unfinished`` lists the corpora with no completed run. Returns ``word``, ``cnt`` and the number
    of ``corpora`` that contain the word.
    """
    with new_output_folder(run_lines.sparkSession, output_path) as staging_dir:
        lines = latest_run_lines(run_lines)
        merged = materialize(merge_count_lines(lines))
        write_parts(merged.orderBy("word"), staging_dir)
        invalid_lines(lines).write.parquet(f"{staging_dir}/{QUARANTINE}")
        unfinished_corpora(run_lines).write.parquet(f"{staging_dir}/{UNFINISHED_TABLE}")
    return merged
