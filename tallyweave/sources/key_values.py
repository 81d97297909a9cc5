"""Write ``key TAB value`` text files and read them back losslessly."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
)

from tallyweave.functions.columns import column
from tallyweave.functions.records import (
    extract_key,
    get_pair_error,
    format_pair_line,
    extract_value,
)
from tallyweave.plans.scratch import materialize
from tallyweave.plans.skew import lookup_join
from tallyweave.sources.filesystem import Location
from tallyweave.sources.publish import QUARANTINE, new_output_folder, part_number

_BYTE_ORDER_MARK = "\ufeff"
# Empty marker file indicating that some keys in its directory start with U+FEFF.
_MARKED_KEYS = "_MARKED_KEYS"


def write_key_values(
    df: DataFrame,
    path: str,
    key: str = "word",
    value: str = "cnt",
    quarantine: bool = False,
) -> None:
    """Write one ``key TAB value LF`` line per row to a new directory, with no header, quoting or escaping.

    The files preserve the partitioning and order of ``df``. A row with a null, TAB, CR or LF in either field
    fails the job. If ``quarantine`` is set, such rows are instead written with their ``reason`` to a Parquet
    table in the ``_quarantine`` subdirectory.
    """
    error = get_pair_error(column(key), column(value))
    with new_output_folder(df.sparkSession, path) as staging_dir:
        write_parts(
            df.filter(error.isNull()) if quarantine else df, staging_dir, key, value
        )
        if quarantine:
            invalid_df = df.filter(error.isNotNull()).select(
                column(key), column(value), error.alias("reason")
            )
            invalid_df.write.parquet(f"{staging_dir}/{QUARANTINE}")


def write_parts(
    df: DataFrame, path: str, key: str = "word", value: str = "cnt"
) -> None:
    """Write the text part files without staging, for jobs that publish other output in the same directory."""
    lines = df.select(format_pair_line(column(key), column(value)).alias("line"))
    observation = Observation()
    bom_count = count_if(col("line").startswith(_BYTE_ORDER_MARK)).alias("marked")
    lines.observe(observation, bom_count).write.option("maxRecordsPerFile", 0).text(
        path
    )
    if observation.get["marked"]:
        (Location(df.sparkSession, path) / _MARKED_KEYS).write_text("")


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Read an output directory exactly as written, returning ``part`` (the part file number) and ``line``.

    A key may start with U+FEFF, which Spark's text reader strips as a byte order mark (BOM) when that key comes
    first in a file. If the writer flagged such keys, the character is restored for each file whose lines add up
    to fewer bytes than its size.
    """
    raw_df = spark.read.text(str(path), lineSep="\n")
    line_cols = [part_number().alias("part"), col("value").alias("line")]
    if not (Location(spark, path) / _MARKED_KEYS).exists():
        return raw_df.select(*line_cols)
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("serial")
    ).alias("place")
    lines = materialize(raw_df.select(*line_cols, "_metadata.file_size", position))
    has_bom = F.sum(octet_length("line") + 1) < F.max("file_size")
    bom_df = lines.groupBy("part").agg(
        F.min("place").alias("place"), when(has_bom, _BYTE_ORDER_MARK).alias("lost")
    )
    joined_df = lookup_join(
        lines, materialize(bom_df.dropna()), ["part", "place"], "left"
    )
    return joined_df.select("part", concat_ws("", "lost", "line").alias("line"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of word counts as ``word``, ``cnt`` and ``part`` (the part file number)."""
    line = col("line")
    return read_parts(spark, path).select(
        extract_key(line).alias("word"),
        extract_value(line).cast("bigint").alias("cnt"),
        "part",
    )
