"""Read the output directories of previous word count runs."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, split

from tallyweave.sources.filesystem import Location
from tallyweave.sources.publish import SUCCESS_MARKER
from tallyweave.sources.text import read_lines


def read_run_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<corpus>/<run number>/*`` as ``corpus_id``, ``run_no``, ``file_name`` and ``raw_line``.

    The corpus id is the directory name. Spark readers skip ``_SUCCESS`` markers, so these are listed
    separately and each becomes a row with a null line. Files at any other depth are ignored.
    """
    lines = read_lines(spark, root, line_sep="\n")
    markers = (Location(spark, root) / f"[^_.]*/*/{SUCCESS_MARKER}").matches()
    marker_paths = pa.array(
        ["/".join(path.split("/")[-3:]) for path in markers], pa.string()
    )
    files = lines.unionByName(
        spark.createDataFrame(pa.table({"file_path": marker_paths})),
        allowMissingColumns=True,
    )
    path_parts = split("file_path", "/")
    return files.filter(col("file_path").rlike(r"\A[^/]+/[0-9]{1,9}/[^/]+\z")).select(
        get(path_parts, 0).alias("corpus_id"),
        get(path_parts, 1).try_cast("int").alias("run_no"),
        get(path_parts, 2).alias("file_name"),
        col("line").alias("raw_line"),
    )
