"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources.text import file_stream_reader

SCHEMAS = {
    "text_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "text_lines": "line_id bigint, article_id bigint, line_no int, feed string, "
    "written_at timestamp_ntz, received_at timestamp_ntz, line string",
    "articles": "article_id bigint, title string, topic string",
    "line_edits": "edit_id bigint, line_id bigint, edited_at timestamp_ntz, new_line string",
    "word_weights": "word string, cnt int, posted_at timestamp_ntz",
    "count_lines": "corpus_id bigint, run_no int, file_name string, raw_line string",
    "left_records": "k bigint, lv string, lsub int, left_at timestamp_ntz",
    "right_records": "k bigint, rv string, rsub bigint, right_at timestamp_ntz, ref_k bigint",
    "record_lines": "side string, file_name string, raw_line string",
    "lexicon": "word string, category string, weight int",
    "phrases": "phrase_id bigint, phrase string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the declared schema of table ``name``."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(str(path))
    )
