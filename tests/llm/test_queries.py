"""Check the built-in queries against brute-force reference results on the sample tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyweave.llm import queries
from tests.llm import brute_force
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return read_column_by_id(data_dir, "documents", "text")


def test_source_mix(spark, data_dir, texts):
    sources = read_column_by_id(data_dir, "documents", "source")
    sizes = Counter()
    for doc_id, text in texts.items():
        sizes[sources[doc_id]] += len(brute_force.words_of(text))
    targets = brute_force.source_targets(sizes)
    plan = queries.source_mix(spark, data_dir)
    assert plan.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    expected = {doc_id: targets[sources[doc_id]] for doc_id in texts}
    assert dict(plan.select("doc_id", "target").collect()) == pytest.approx(expected)
    assert dict(plan.groupBy("source").sum("taken").collect()) == pytest.approx(
        targets, rel=0.05
    )


def test_near_duplicate_documents(spark, data_dir, texts):
    assert collect_multiset(
        queries.near_duplicate_documents(spark, data_dir)
    ) == Counter(brute_force.near_duplicates(texts))


def test_archived_pages(spark, data_dir):
    expected = brute_force.archived_pages(read_column_by_id(data_dir, "pages", "html"))
    assert collect_multiset(
        queries.archived_pages(spark, data_dir).drop("url")
    ) == Counter(expected)


def test_document_quality(spark, data_dir, texts):
    scores = dict(
        queries.document_quality(spark, data_dir)
        .select("doc_id", "quality_score")
        .collect()
    )
    labels = read_column_by_id(data_dir, "labels", "quality")
    assert scores.keys() == texts.keys()
    assert sum(
        round(scores[doc_id]) == label for doc_id, label in labels.items()
    ) > 0.98 * len(labels)


def test_document_languages(spark, data_dir):
    languages = read_column_by_id(data_dir, "documents", "lang")
    held_out = queries.document_languages(spark, data_dir).filter("held_out").collect()
    assert len(held_out) == pytest.approx(len(languages) / 5, rel=0.2)
    assert sum(row.lang_pred == languages[row.doc_id] for row in held_out) > 0.98 * len(
        held_out
    )


def test_personal_data(spark, data_dir, texts):
    expected = Counter()
    for doc_id, text in texts.items():
        spans = brute_force.find_pii_spans(text)
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        expected[
            doc_id,
            *counts,
            brute_force.digest(",".join(":".join(map(str, span)) for span in spans)),
        ] += 1
    assert (
        collect_multiset(queries.personal_data(spark, data_dir).drop("spans"))
        == expected
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = Counter()
    for (doc_id, text), removed_positions in zip(
        texts.items(),
        brute_force.repeated_word_positions(list(texts.values())),
        strict=True,
    ):
        words = brute_force.words_of(text)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[
            doc_id, len(words), len(removed_positions), brute_force.digest(cleaned_text)
        ] += 1
    assert collect_multiset(queries.repeated_passages(spark, data_dir)) == expected


def test_near_duplicate_embeddings(spark, data_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert collect_multiset(result_df.drop("recall")) == Counter(
        brute_force.near_duplicate_vectors(rows)
    )


def test_benchmark_contamination(spark, data_dir, texts):
    benchmark_shingles = [
        brute_force.shingle_set(text)
        for text in read_column_by_id(data_dir, "benchmark", "text").values()
    ]
    flags = dict(
        queries.benchmark_contamination(spark, data_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags.keys() == texts.keys() and any(flags.values())
    for doc_id, text in texts.items():
        doc_shingles = brute_force.shingle_set(text)
        overlap = max(
            len(item_shingles & doc_shingles) / len(item_shingles)
            for item_shingles in benchmark_shingles
        )
        assert flags[doc_id] == (overlap > 0.5) or 0.3 < overlap < 0.9
