from collections import Counter

import pytest

from tallyweave.jobs.merge_runs import merge_count_files
from tallyweave.operators.count_runs import compare_runs
from tallyweave.sources.run_folders import read_run_folders
from tests.support import collect_multiset, read_part_texts, write_files

# Synthetic run output that includes truncated lines, overflowed counts and malformed records.
RUN_FILES = {
    "news/2/part-0": "a\t1\nb\t2\ngone\t5\n",
    "news/2/_SUCCESS": "",
    "news/10/part-0": "a\t1\nb\t1\nwrapped\t-2147483648\n",
    "news/10/part-1": "b\t2\na b\t1\nc\t1e3\n",
    "news/10/_log": "a\t99\n",
    "news/10/_SUCCESS": "",
    "news/11/part-0": "a\t7\nb",
    "old mail/1/part-0": "a\t4\n",
    "old mail/1/_SUCCESS": "",
    "chat/3/part-0": "a\t100\n",
    "notes.txt": "a\t1000\n",
}


@pytest.fixture
def run_lines(spark, tmp_path):
    return read_run_folders(spark, write_files(tmp_path / "runs", RUN_FILES))


def test_merges_latest_completed_runs_and_reports_unfinished_runs_and_invalid_lines(
    spark, tmp_path, run_lines
):
    output_dir = tmp_path / "out"
    assert collect_multiset(merge_count_files(run_lines, str(output_dir))) == Counter(
        [("a", 5, 2), ("b", 3, 1)]
    )
    assert "".join(read_part_texts(output_dir)) == "a\t5\nb\t3\n"
    assert (output_dir / "_SUCCESS").exists()
    assert collect_multiset(spark.read.parquet(str(output_dir / "_unfinished"))) == {
        ("chat", 3): 1
    }
    assert collect_multiset(
        spark.read.parquet(str(output_dir / "_quarantine"))
    ) == Counter(
        [
            ("news", 10, "part-0", "wrapped\t-2147483648", "negative_count"),
            ("news", 10, "part-1", "a b\t1", "bad_word"),
            ("news", 10, "part-1", "c\t1e3", "bad_count"),
        ]
    )


def test_compares_first_and_last_completed_runs(run_lines):
    assert collect_multiset(compare_runs(run_lines)) == Counter(
        [("news", "b", 2, 3), ("news", "gone", 5, None)]
    )
