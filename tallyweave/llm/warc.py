"""Write web pages as WARC archives, and read archives in parallel splits.

A task that starts in the middle of an archive can't distinguish a real record from one embedded in a payload, so
reading takes three steps:

1. Each task lists the candidate records in its byte range, along with the offset of each one's successor.
2. Pointer jumping finds the candidates that are reachable from the start of their file.
3. Only the reachable records are read.

Tasks open files through PyArrow, so archives can be stored on a shared mount, HDFS, S3 or GCS.
"""

import base64
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    sequence,
    sha1,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyweave.llm.batches import Batches, rows_of, batch_rows_by_size
from tallyweave.llm.warc_records import WarcReader, encode_record
from tallyweave.plans.scratch import (
    LoopState,
    keeps_only_result,
    materialize,
    scratch_scope,
)
from tallyweave.plans.sizes import require_positive
from tallyweave.plans.skew import lookup_join
from tallyweave.sources.filesystem import Location
from tallyweave.sources.publish import new_output_folder

# The standard WARC profile URI for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_TASK_BYTES = 2**27
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1_000,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new directory, with one file per partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response and the others as revisits of it. Null html becomes an empty payload, and a null or empty URL becomes
    ``about:blank``. A page with a null id is always a response. Duplicate rows are each written. If ``gzip_level`` is
    None, the files are uncompressed. Each page is a single record regardless of size. Other columns are ignored, and
    empty input produces a directory with no archives.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("binary"),
        payload.alias("payload"),
    )
    rows = rows.withColumn("digest", sha1("payload"))
    by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    ).where("pages > 1")
    with scratch_scope(), new_output_folder(spark, path) as staging_path:
        staging_dir = Location(spark, staging_path)
        staging_dir.make_folder()
        uri = staging_dir.uri
        with_originals = lookup_join(
            rows, materialize(duplicates.drop("pages")), ["digest"], "left"
        )
        written = with_originals.mapInArrow(
            lambda batches: _write_file(batches, uri, date, gzip_level), "file string"
        )
        written.write.format("noop").mode("overwrite").save()


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 2**23, salvage: bool = False
) -> DataFrame:
    """Return one row per record with ``file``, ``offset``, header ``fields`` (lowercase keys) and ``payload``.

    ``path`` is a file, directory or glob. Files are uncompressed, or gzipped with one member per record; an empty file
    has no records. Raises ``ValueError`` if the record chain doesn't reach the end of its file, unless ``salvage`` is
    set, in which case the records before the corruption are returned. ``split_bytes`` doesn't affect the result.
    """
    require_positive("split_bytes", split_bytes)
    listing = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    files = listing.select(col("_metadata.file_path").alias("file"), "length").where(
        col("length") > 0
    )
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, ceil(total_bytes / _TASK_BYTES))
    chains = _find_valid_chains(files, split_bytes, tasks, salvage)
    return chains.repartition(tasks).mapInArrow(
        _read_chains, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and SHA-1 are computed from the stored payload. For a revisit they come from the referenced response, and
    ``refers_to`` is that response's page id. All three are null if the response is missing from ``records``.
    """
    get_field = col("fields").getItem
    metadata = materialize(
        records.select(
            get_field("page-id").try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            get_field("warc-type").alias("record_type"),
            get_field("warc-target-uri").alias("url"),
            coalesce(get_field("warc-refers-to"), get_field("warc-record-id")).alias(
                "response"
            ),
        )
    )
    responses, revisits = (
        metadata.where(col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    targets = responses.select(
        "response", col("page_id").alias("refers_to"), *payload_cols
    ).dropDuplicates(["response"])
    resolved_revisits = lookup_join(
        revisits.drop(*payload_cols), targets, ["response"], "left"
    )
    page_index = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return page_index.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _write_file(
    batches: Batches, output_dir: str, date: str, gzip_level: int | None
) -> Batches:
    """Write a partition to a hidden per-attempt file, then rename it, so only a complete file gets the final name."""
    pages = rows_of(batches)
    if (first_page := next(pages, None)) is None:
        return
    task_context = TaskContext.get()
    filesystem, output_dir = _resolve_uri(output_dir)
    filename = f"part-{task_context.partitionId():05}.warc" + (
        "" if gzip_level is None else ".gz"
    )
    temp_path = f"{output_dir}/.{filename}.attempt-{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as file:
        for page in chain([first_page], pages):
            file.write(encode_record(*_build_page_record(date, **page), gzip_level))
    filesystem.move(temp_path, f"{output_dir}/{filename}")
    yield pa.record_batch({"file": [filename]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict, bytes]:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {digest}').urn}>"

    is_revisit = None not in (page_id, original) and page_id != original
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's filesystem and path, escaping the non-ASCII characters that Hadoop allows but Arrow rejects."""
    return FileSystem.from_uri(quote(uri, safe=string.punctuation))


@contextmanager
def _open_archive(uri: str) -> Iterator[WarcReader]:
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        yield WarcReader(file)


@keeps_only_result
def _find_valid_chains(
    files: DataFrame, split_bytes: int, tasks: int, salvage: bool
) -> DataFrame:
    """Return ``file``, ``offset`` and ``exit`` of the valid record chain for each split in which a record starts."""
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits = (
        files.select("file", start)
        .withColumn("end", col("start") + split_bytes)
        .repartition(tasks)
    )
    candidates = materialize(
        splits.mapInArrow(
            _candidates, "file string, offset long, successor long, exit long"
        )
    )
    # A chain can enter a split only at the start of the file or where another chain exits an earlier split.
    entry_offsets = candidates.select(
        "file", explode(array(lit(0), "exit")).alias("offset")
    ).distinct()
    chains = _filter_reachable_chains(
        candidates.join(entry_offsets, ["file", "offset"]).drop("successor")
    )
    if not salvage:
        end_offsets = chains.groupBy("file").agg(F.max("exit").alias("end"))
        if (
            corrupt := files.join(end_offsets, "file", "left")
            .where(~col("end").eqNullSafe(col("length")))
            .first()
        ):
            raise ValueError(
                f"{corrupt.file} has no WARC record at offset {corrupt.end or 0}"
            )
    return chains


def _candidates(batches: Batches) -> Batches:
    """Yield each candidate with its successor and the ``exit`` offset where its chain leaves the split or ends."""
    for split in rows_of(batches):
        with _open_archive(split["file"]) as archive:
            offsets = archive.magic_offsets(split["start"], split["end"])
            successors = {
                offset: next_offset
                for offset in offsets
                if (next_offset := archive.successor(offset))
            }
        exits = {}
        for offset, successor in reversed(successors.items()):
            exits[offset] = exits.get(successor, successor)
        if exits:
            columns = {
                "offset": [*exits],
                "successor": [*reversed(successors.values())],
                "exit": [*exits.values()],
            }
            yield pa.record_batch({"file": [split["file"]] * len(exits)} | columns)


def _filter_reachable_chains(chains: DataFrame) -> DataFrame:
    """Return the chains reachable from offset 0, using pointer jumping.

    After n iterations, the first 2^n chains of a file are marked ``reached`` and every ``jump`` points 2^n chains
    ahead, or is null if that is past the end.
    """
    state = LoopState(
        chains.withColumns({"jump": col("exit"), "reached": col("offset") == 0})
    )
    while not state.table.where(
        (col("offset") == 0) & col("jump").isNotNull()
    ).isEmpty():
        active, finished = (
            state.table.where(col("jump").isNull() == is_finished)
            for is_finished in (False, True)
        )
        next_jumps = state.table.select(
            "file", col("offset").alias("jump"), col("jump").alias("further")
        )
        doubled = (
            active.join(next_jumps, ["file", "jump"], "left")
            .drop("jump")
            .withColumnRenamed("further", "jump")
        )
        reached = active.where("reached").select(
            "file", col("jump").alias("offset"), lit(True).alias("arrived")
        )
        marked = doubled.unionByName(finished).join(reached, ["file", "offset"], "left")
        state.advance(
            marked.withColumn("reached", coalesce("arrived", "reached")).drop("arrived")
        )
    return state.table.where("reached").select("file", "offset", "exit")


def _read_chains(batches: Batches) -> Batches:
    def read_records(file: str, offset: int, exit: int) -> Iterator[dict]:
        with _open_archive(file) as archive:
            while offset < exit:
                record = archive.record(offset)
                yield {
                    "file": file,
                    "offset": offset,
                    "fields": record.fields,
                    "payload": record.payload,
                }
                offset = record.successor

    return batch_rows_by_size(
        (record for row in rows_of(batches) for record in read_records(**row)),
        _RECORD_SCHEMA,
        "payload",
    )
