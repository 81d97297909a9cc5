"""Atomic publishing of output directories."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from tallyweave.sources.filesystem import TempPath, Location

SUCCESS_MARKER = "_SUCCESS"
# Rejected records are stored inside the output directory; the leading underscore makes readers skip them.
QUARANTINE = "_quarantine"


@contextmanager
def new_output_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory next to ``path``, then mark it complete and rename it to ``path``.

    An existing ``path`` raises ``FileExistsError`` and is left untouched. A failed or killed job never creates
    ``path``, so it is safe to retry. The rename is atomic on HDFS, POSIX file systems and object stores with a
    hierarchical namespace; on a flat object store it is a copy.
    """
    output_dir = Location(spark, path)
    if output_dir.exists():
        raise FileExistsError(f"output folder {output_dir} already exists")
    staging_dir = TempPath(output_dir.parent, f".{output_dir.name}.draft-")
    try:
        yield str(staging_dir)
        marker = staging_dir / SUCCESS_MARKER
        if not marker.exists():
            marker.write_text("")
        staging_dir.move_to(output_dir)
    except BaseException:
        staging_dir.discard()
        raise


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and return a DataFrame that reads it back."""
    with new_output_folder(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def part_number() -> Column:
    """Extract the number of the partition that wrote a row from its part file name."""
    return split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast("int")
