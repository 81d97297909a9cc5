"""Pure-Python reference implementations and helpers for validating Spark results."""

import gzip
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyweave.sources.store import Commit


def split_words(text: str | None) -> list[str]:
    return [word for word in re.split("[ \t\n\r\f]", text or "") if word]


def count_words(texts) -> Counter:
    return Counter(word for text in texts for word in split_words(text))


def file_lines(files: dict[str, bytes]) -> list[tuple[str, str]]:
    """Return a (path, text) pair for each line of every non-hidden file."""
    lines = []
    for path, content in files.items():
        if not any(name.startswith(("_", ".")) for name in path.split("/")):
            uncompressed = gzip.decompress(content) if path.endswith(".gz") else content
            without_bom = uncompressed.removeprefix(b"\xef\xbb\xbf")
            lines += [
                (path, line.decode(errors="replace"))
                for line in without_bom.splitlines()
            ]
    return lines


def write_files(directory: Path, files: dict[str, bytes | str]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def read_part_texts(output_dir: Path) -> list[str]:
    """Return the contents of the part files in an output directory, sorted by file name."""
    return [part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))]


def make_lines_df(spark, texts) -> DataFrame:
    return spark.createDataFrame([(text,) for text in texts], "line string")


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def partitions(df: DataFrame) -> dict[int, list[tuple]]:
    """Return the rows of each non-empty partition in order, keyed by partition ID."""
    rows_by_partition = {}
    for *values, partition_id in df.withColumn(
        "partition", spark_partition_id()
    ).collect():
        rows_by_partition.setdefault(partition_id, []).append(tuple(values))
    return rows_by_partition


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(spark) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def get_reference_sql(query) -> str | None:
    """Return the reference SQL defined in a built-in query's module, or None if it has none."""
    return query.__globals__.get(f"{query.__name__.upper()}_SQL")


def run_sql(sql: str, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``df`` and the SQL result have the same columns and rows, ignoring row order and float rounding."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    (actual_exact, actual_floats), (expected_exact, expected_floats) = (
        _split_exact_and_float_values(actual),
        _split_exact_and_float_values(expected),
    )
    assert actual_exact == expected_exact
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-12)


def _split_exact_and_float_values(table) -> tuple[list[str], list[float]]:
    rows = sorted(
        (
            repr([value for value in row.values() if not isinstance(value, float)]),
            [value for value in row.values() if isinstance(value, float)],
        )
        for row in table.to_pylist()
    )
    return [exact for exact, _ in rows], [
        value for _, floats in rows for value in floats
    ]


@contextmanager
def stop_at_batch(number: int, published: bool = False):
    """Inject and expect a job failure just before store batch ``number`` is published (just after, if ``published``)."""
    original_publish = Commit._publish

    def publish_with_failure(commit):
        should_fail = commit.version == number
        if published or not should_fail:
            original_publish(commit)
        if should_fail:
            raise RuntimeError("stopped for the test")

    with mock.patch.object(Commit, "_publish", publish_with_failure):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
