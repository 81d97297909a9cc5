"""Tests for the corpus pipeline. All documents are synthetic, including low-quality text, toxic text and addresses."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, replace_words_at, generate_text
from tests.support import collect_multiset

BENCHMARK_ITEM = generate_text(-1_000, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 40), "en", "ab"[doc_id % 2], 0)
    for doc_id in range(100)
]
LOW_QUALITY_DOCS = [
    (doc_id, f"{generate_text(doc_id, 3).upper()} $$$ " * 20, "en", "a", 0)
    for doc_id in range(100, 140)
]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 70)} numbskull", "en", "b", 0)
    for doc_id in range(140, 180)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, *CLEAN_DOCS[3][1:]),
    (201, replace_words_at(CLEAN_DOCS[5][1], [0]), "en", "a", 0),
]
CONTAMINATED_DOC = (
    202,
    f"{generate_text(202, 30)} {BENCHMARK_ITEM} {generate_text(203, 20)}",
    "en",
    "a",
    0,
)
PII_DOC = (204, f"{generate_text(204, 90)} ann@example.com", None, None, None)
NULL_ID_DOC = (None, generate_text(205, 70), "en", "a", 0)


def write_tables(spark, data_dir, rows) -> str:
    labels = [
        (doc_id, int(not 100 <= doc_id < 140), int(doc_id >= 140))
        for doc_id in range(180)
        if doc_id % 3
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output_and_clean_documents_are_mixed(
    spark, tmp_path
):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
            NULL_ID_DOC,
        ],
    )
    redacted_doc = (204, PII_DOC[1].replace("ann@example.com", "[EMAIL]"), None, None)
    expected = {
        "quality": [
            *CLEAN_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
            NULL_ID_DOC,
        ],
        "near_dedup": [*CLEAN_DOCS, CONTAMINATED_DOC, PII_DOC, NULL_ID_DOC],
        "decontamination": [*CLEAN_DOCS, PII_DOC, NULL_ID_DOC],
        "pii": [
            (*row[:4], len(row[1])) for row in [*CLEAN_DOCS, redacted_doc, NULL_ID_DOC]
        ],
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs, previous_docs = spark.read.parquet(f"{data_dir}/{name}"), docs
        if name in expected:
            assert docs.schema == previous_docs.schema and collect_multiset(
                docs
            ) == collect_multiset(documents(spark, expected[name]))
    input_word_count, mixed_word_count = (
        sum(len(row.text.split()) for row in df.collect())
        for df in (previous_docs, docs)
    )
    assert mixed_word_count == pytest.approx(1.5 * input_word_count, rel=0.02)


@pytest.mark.parametrize(
    "name, rows_out",
    [("near_dedup", 5), ("decontamination", 8), ("pii", 8), ("mixing", 3)],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, rows_out
):
    rows = [(None, None), (-1, ""), (-2, None), (-3, generate_text(1, 100_000))] * 2
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, rows), write_tables(spark, tmp_path, [])
    )
    assert (
        result_df.columns == documents(spark, []).columns
        and len(result_df.collect()) == rows_out
    )


@pytest.mark.parametrize(
    "rows, taken",
    [
        ([], set()),
        ([(None, None), (-1, ""), (-2, generate_text(1, 200_000))] * 2, {-2}),
    ],
)
def test_full_pipeline_handles_empty_input_and_edge_case_rows(
    spark, tmp_path, rows, taken
):
    assert {
        row.doc_id
        for row in corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, rows)
        ).collect()
    } == taken
