"""Word counts and inner joins over large, skewed data, on PySpark."""

import sys

from pyspark import cloudpickle

from tallyweave.jobs.join_files import inner_join_files
from tallyweave.jobs.word_count import word_count_files
from tallyweave.operators.counting import (
    merge_counts,
    sum_by_key,
    tokenize,
    word_count,
    word_pairs,
)
from tallyweave.operators.joins import (
    inner_join,
    inner_join_partitioned,
    inner_join_within,
)
from tallyweave.operators.layout import partition_by_key, sort_by_key
from tallyweave.sources.key_values import read_counts, write_key_values
from tallyweave.sources.store import Store
from tallyweave.sources.text import read_lines

__all__ = [
    "Store",
    "inner_join",
    "inner_join_files",
    "inner_join_partitioned",
    "inner_join_within",
    "merge_counts",
    "partition_by_key",
    "read_counts",
    "read_lines",
    "sort_by_key",
    "sum_by_key",
    "tokenize",
    "word_count",
    "word_count_files",
    "word_pairs",
    "write_key_values",
]

# Pickle the few Python functions that run inside tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
