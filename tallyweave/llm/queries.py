"""Queries that run each operator in this package with its standard settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from tallyweave.llm import (
    decontamination,
    embeddings,
    language,
    minhash,
    mixing,
    pii,
    quality,
    substrings,
    warc,
)
from tallyweave.llm.pii_labelers import KINDS
from tallyweave.llm.words import WORD_PATTERN
from tallyweave.plans.scratch import new_scratch_path
from tallyweave.sources.tables import read_table

# Sources are weighted 5, 2 and 1 in turn, with a total budget of 1.5x the corpus. Each document is used at most twice.
SOURCE_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), **SOURCE_MIX).drop(
        "draw"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept after deduplication."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and build a page index."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.build_page_index(warc.read_warc(spark, archive_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(
        docs, quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predicted = language.identify_languages(
        docs, language.train_language_profiles(docs.filter(~is_held_out))
    )
    return predicted.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts by kind, a hash of base spans, and all spans as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span.base)

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii.find_personal_data(docs, pii.train_span_model(docs)).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in KINDS if kind.base),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words removed from each document as repeated passages, and a hash of the remaining words."""
    cleaned = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    kept_words = concat_ws(" ", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(kept_words, 256).alias("kept_sha256")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether it is kept after deduplication."""
    return embeddings.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which one."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.build_contamination_report(docs, benchmark)
