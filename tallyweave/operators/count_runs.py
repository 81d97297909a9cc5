"""Merge and compare the text output of previous word count runs.

The input has one row per output line: ``corpus_id``, ``run_no``, ``file_name`` and ``raw_line``. A run is
finished if it has a row for its ``_SUCCESS`` marker. Other runs were interrupted and may have truncated lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, when

from tallyweave.operators.parsing import filter_valid, parse_counts, filter_invalid
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join
from tallyweave.sources.publish import SUCCESS_MARKER

_RUN_KEY_COLUMNS = ["corpus_id", "run_no"]


def latest_run_lines(run_lines: DataFrame) -> DataFrame:
    """Return the data lines of the latest finished run for each corpus."""
    latest_runs = (
        run_lines.filter(_is_success_marker())
        .groupBy("corpus_id")
        .agg(F.max("run_no").alias("run_no"))
    )
    return lookup_join(
        _filter_data_lines(run_lines), materialize(latest_runs), _RUN_KEY_COLUMNS
    )


def unfinished_corpora(run_lines: DataFrame) -> DataFrame:
    """Return the corpora that have no finished run, with their ``last_run_no``."""
    corpora = run_lines.groupBy("corpus_id").agg(
        F.max("run_no").alias("last_run_no"),
        bool_or(_is_success_marker()).alias("finished"),
    )
    return corpora.filter(~col("finished")).drop("finished")


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that don't match the ``word TAB count`` format, with the failure ``reason``."""
    return filter_invalid(parse_counts(lines, "raw_line")).drop("word", "cnt")


def merge_count_lines(lines: DataFrame) -> DataFrame:
    """Aggregate valid lines by ``word`` into a total ``cnt`` and the number of ``corpora`` containing it."""
    per_corpus = (
        _parse_valid_counts(lines)
        .groupBy("corpus_id", "word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    return per_corpus.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), count("*").alias("corpora")
    )


def compare_runs(run_lines: DataFrame) -> DataFrame:
    """Return ``old_cnt`` and ``new_cnt`` where they differ between a corpus's first and last finished runs.

    A count is null if the word is missing from that run. Both runs are summed in one conditional aggregation.
    """
    finished_runs = run_lines.filter(_is_success_marker()).groupBy("corpus_id")
    run_bounds = finished_runs.agg(
        F.min("run_no").alias("old_run"), F.max("run_no").alias("new_run")
    )
    runs_to_compare = run_bounds.filter(col("old_run") < col("new_run")).select(
        "corpus_id", "new_run", explode(array("old_run", "new_run")).alias("run_no")
    )
    counts = _parse_valid_counts(
        lookup_join(
            _filter_data_lines(run_lines),
            materialize(runs_to_compare),
            _RUN_KEY_COLUMNS,
        )
    )
    is_new = col("run_no") == col("new_run")
    pivoted = counts.groupBy("corpus_id", "word").agg(
        F.sum(when(~is_new, col("cnt"))).alias("old_cnt"),
        F.sum(when(is_new, col("cnt"))).alias("new_cnt"),
    )
    return pivoted.filter(~col("old_cnt").eqNullSafe(col("new_cnt")))


def _is_success_marker() -> Column:
    return col("file_name") == SUCCESS_MARKER


def _filter_data_lines(run_lines: DataFrame) -> DataFrame:
    file_name = col("file_name")
    return run_lines.filter(~file_name.startswith("_") & ~file_name.startswith("."))


def _parse_valid_counts(lines: DataFrame) -> DataFrame:
    return filter_valid(parse_counts(lines, "raw_line"))
