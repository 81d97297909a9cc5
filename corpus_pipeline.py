"""Build a training mix from raw documents: quality filtering, near-dedup, decontamination, PII redaction and mixing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage takes the session, the
previous stage's output and that directory. Every stage passes extra columns through regardless of their names,
processes text without truncation, and returns empty output for empty input. Duplicate rows get the same result from
the quality filter, and near-dedup keeps one of them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallyweave.llm import decontamination, minhash, mixing, pii, quality
from tallyweave.llm.queries import SOURCE_MIX
from tallyweave.plans.scratch import keeps_only_result
from tallyweave.session import build_session
from tallyweave.sources.publish import publish_table
from tallyweave.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as junk or toxic. Null text is treated as empty. Without labels, all rows are kept."""
    return quality.drop_rejected(
        docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with a null id or no words are always kept."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows are checked independently, and those with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted = pii.redact(docs, pii.train_span_model(docs))
    return redacted.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy, numbered by ``copy_no``. Null is a source; rows with no words are excluded."""
    return mixing.mix(docs, **SOURCE_MIX)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _apply_stage(docs, stage, sf_dir)
    return docs


@keeps_only_result
def _apply_stage(docs: DataFrame, stage, sf_dir: str) -> DataFrame:
    return stage(docs.sparkSession, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    publish_table(
        run(build_session("corpus pipeline"), arguments.data_dir), arguments.output
    )
