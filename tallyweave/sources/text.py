"""Read files, directories and globs of plain or compressed text as one row per line."""

import re
from functools import reduce
from itertools import count, takewhile
from operator import or_

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    decode,
    element_at,
    encode,
    explode,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from tallyweave.plans.sizes import has_files
from tallyweave.sources.filesystem import Location

_GLOB_CHARACTER = re.compile(r"[*?\[{]")
# Prefixes of hidden names. Spark's listing doesn't filter out names like _a=1 or directories matched by a glob.
_HIDDEN_PREFIXES = ("/_", "/.")
_READER_OPTIONS = {
    # Without this, Spark skips nested directories and treats one named like k=1 as a partition.
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
    # Hadoop's checksums for local files fail on a name with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# By default a file stream ignores files that are a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "3650000d"
# Extensions (case-insensitive) that Spark's text reader always decompresses.
_CODEC_EXTENSIONS = ("bz2", "deflate", "gz", "gzip", "lz4", "snappy", "zst", "zstd")
# The Hadoop shell adds this suffix to in-progress uploads. No Spark source lists these files.
_UPLOAD_SUFFIX = "._COPYING_"
_EMPTY_BZIP2_BYTES = 14
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_lines(
    spark: SparkSession,
    path: str,
    line_sep: str | None = None,
    repair: bool = True,
    any_codec: bool = False,
) -> DataFrame:
    """Read one row per line, with ``file_path`` (relative to the base directory of ``path``) and ``line``.

    Directories are read recursively, skipping files and directories whose names start with ``_`` or a dot. Files
    ending in ``.gz`` are decompressed, and ``any_codec`` enables Hadoop's other codecs. A corrupt file or missing
    path fails the job. Lines end at LF, CR or CRLF unless ``line_sep`` is given. A file's leading byte order mark
    is stripped. Malformed UTF-8 is replaced with U+FFFD, or left unchanged if ``repair`` is false.

    A plain text file with a misleading codec extension, such as ``notes.bz2``, is read in full by a single task.
    """
    base_dir = _resolve_base_dir(spark, path)
    source = _bypass_sink_log(spark, path)
    text_df = spark.read.options(**_READER_OPTIONS).text(source, lineSep=line_sep)
    lines = _select_visible_files(text_df, base_dir, "value")
    if has_files(text_df.filter(_has_codec_extension())):
        binary_df = _read_codec_extension_files(
            spark.read.options(**_READER_OPTIONS), source
        )
        if any_codec:
            _require_bzip2_content(binary_df, text_df, base_dir)
        else:
            lines = _union_misnamed_files(text_df, binary_df, base_dir, line_sep)
    for pattern in _upload_patterns(spark, path):
        lines = lines.union(
            _split_files_into_lines(_read_uploads(spark, pattern, base_dir), line_sep)
        )
    return lines.select(
        "file_path",
        (make_valid_utf8("value") if repair else col("value")).alias("line"),
    )


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    await_uploads: bool = False,
) -> DataFrame:
    """Stream lines as in ``read_lines``, processing each file once, in a single micro-batch, regardless of age.

    A stream sees a file named ``*._COPYING_`` only after it is renamed. If one exists at startup, this raises
    ``ValueError`` unless ``await_uploads`` is set to indicate that the rename is expected.
    """
    base_dir = _resolve_base_dir(spark, path)
    source = _bypass_sink_log(spark, path)
    for pattern in [] if await_uploads else _upload_patterns(spark, path):
        if (
            upload := _read_uploads(spark, pattern, base_dir)
            .select("file_path")
            .first()
        ):
            raise ValueError(
                f"a stream can't read {upload.file_path}; rename it, or pass await_uploads"
            )
    text_df = file_stream_reader(spark, files_per_batch).text(source)
    binary_df = _read_codec_extension_files(
        file_stream_reader(spark, files_per_batch), source
    )
    lines = _union_misnamed_files(text_df, binary_df, base_dir, line_sep=None)
    return lines.select("file_path", make_valid_utf8("value").alias("line"))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that doesn't skip nested, old or unreadable files."""
    reader = spark.readStream.options(**_READER_OPTIONS, maxFileAge=_UNLIMITED_FILE_AGE)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def _resolve_base_dir(spark: SparkSession, path: str) -> Location:
    """Return the deepest directory that contains everything ``path`` can match."""
    base_dir = Location(spark, path)
    while _GLOB_CHARACTER.search(str(base_dir)) or not base_dir.is_folder():
        base_dir = base_dir.parent
    return base_dir


def _bypass_sink_log(spark: SparkSession, path: str) -> str:
    """Convert a directory to a glob that matches only itself, so Spark lists it and ignores ``_spark_metadata``."""
    location = Location(spark, path)
    return (
        str(location) + "{/}" if location.name and location.is_folder() else str(path)
    )


def _is_hidden(relative_path: Column) -> Column:
    return reduce(or_, (relative_path.contains(prefix) for prefix in _HIDDEN_PREFIXES))


def _select_visible_files(
    df: DataFrame, base_dir: Location, value_col: str
) -> DataFrame:
    relative_path = substr(
        col("_metadata.file_path"), lit(len(base_dir.uri.rstrip("/")) + 1)
    )
    file_path = url_decode(replace(substr(relative_path, lit(2)), lit("+"), lit("%2B")))
    # The file listing rarely includes hidden files, so checking it first usually avoids a per-row filter.
    if df.isStreaming or has_files(df.filter(_is_hidden(relative_path))):
        df = df.filter(~_is_hidden(relative_path))
    # Keep one metadata field referenced; otherwise a plan that drops the path copies all of them into every row.
    return df.filter(col("_metadata.file_size") > 0).select(
        file_path.alias("file_path"), value_col
    )


def _has_codec_extension() -> Column:
    file_name = col("_metadata.file_name")
    extension = substring_index(file_name, ".", -1)
    return (
        lower(extension).isin(*_CODEC_EXTENSIONS)
        & (extension != "gz")
        & (extension != file_name)
    )


def _read_codec_extension_files(
    reader: DataFrameReader | DataStreamReader, source: str
) -> DataFrame:
    """Read the raw bytes of files that Spark's text reader would decompress, except those ending in ``.gz``."""
    ext_globs = (
        "".join(f"[{letter}{letter.upper()}]" for letter in ext)
        for ext in _CODEC_EXTENSIONS
        if ext != "gz"
    )
    pattern = f"*.{{G[zZ],gZ,{','.join(ext_globs)}}}"
    return reader.format("binaryFile").load(
        source, schema=_BINARY_FILE_SCHEMA, pathGlobFilter=pattern
    )


def _union_misnamed_files(
    text_df: DataFrame, binary_df: DataFrame, base_dir: Location, line_sep: str | None
) -> DataFrame:
    misnamed_df = _split_files_into_lines(
        _select_visible_files(binary_df, base_dir, "content"), line_sep
    )
    return _select_visible_files(
        text_df.filter(~_has_codec_extension()), base_dir, "value"
    ).union(misnamed_df)


def _split_files_into_lines(df: DataFrame, line_sep: str | None) -> DataFrame:
    """Split file contents into lines as the text reader does. Latin-1 maps each byte to exactly one character."""

    def hex_escape(text: str) -> str:
        return "".join(f"\\x{byte:02x}" for byte in text.encode())

    text = regexp_replace(
        decode("content", "ISO-8859-1"), r"\A" + hex_escape("\ufeff"), ""
    )
    split_df = df.select(
        "file_path",
        split(text, hex_escape(line_sep) if line_sep else r"\r\n?|\n").alias("pieces"),
    )
    lines = F.slice(
        "pieces", 1, size("pieces") - (element_at("pieces", -1) == "").cast("int")
    )
    exploded_df = split_df.select("file_path", explode(lines).alias("value"))
    return exploded_df.withColumn("value", encode("value", "ISO-8859-1").cast("string"))


def _upload_patterns(spark: SparkSession, path: str) -> list[str]:
    """Return a glob for each depth under ``path`` that contains in-progress uploads."""
    root = Location(spark, path)
    levels = takewhile(
        Location.has_matches, (root / "/".join("*" * depth) for depth in count(1))
    )
    try:
        patterns = [f"{level}{_UPLOAD_SUFFIX}" for level in levels]
    except IllegalArgumentException:
        # Hadoop can't expand a glob in a directory that contains a name with a colon.
        return [file for file in root.walk() if file.endswith(_UPLOAD_SUFFIX)]
    if root.name.endswith(("*", _UPLOAD_SUFFIX)):
        patterns.append(str(root).removesuffix(_UPLOAD_SUFFIX) + _UPLOAD_SUFFIX)
    return [pattern for pattern in patterns if Location(spark, pattern).has_matches()]


def _read_uploads(spark: SparkSession, pattern: str, base_dir: Location) -> DataFrame:
    df = spark.createDataFrame(
        spark.sparkContext.binaryFiles(pattern), "path string, content binary"
    )
    relative_path = substr(col("path"), lit(len(str(base_dir).rstrip("/")) + 1))
    return df.filter(~_is_hidden(relative_path)).select(
        substr(relative_path, lit(2)).alias("file_path"), "content"
    )


def _require_bzip2_content(
    binary_df: DataFrame, text_df: DataFrame, base_dir: Location
) -> None:
    """Raise on invalid ``.bz2`` files. Hadoop's bzip2 codec reads invalid input as empty, while its others fail."""
    is_bzip2 = lower("_metadata.file_name").endswith(".bz2") & (
        col("_metadata.file_size") > _EMPTY_BZIP2_BYTES
    )
    readable_df = (
        _select_visible_files(text_df.filter(is_bzip2), base_dir, "value")
        .select("file_path")
        .distinct()
    )
    if (
        invalid_file := _select_visible_files(
            binary_df.filter(is_bzip2), base_dir, "length"
        )
        .join(readable_df, "file_path", "left_anti")
        .first()
    ):
        raise ValueError(f"{invalid_file.file_path} is not a bzip2 file")
