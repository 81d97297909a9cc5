"""Tests for decontamination, using synthetic documents and benchmark items."""

import numpy as np
import pytest

from tallyweave.llm.decontamination import (
    MatchConfig,
    build_contamination_report,
    drop_contaminated,
)
from tallyweave.llm.simhash import (
    HammingIndex,
    compute_fingerprints,
    compute_cumulative_votes,
)
from tests.llm.corpus import (
    documents,
    replace_words_at,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_multiset

BENCHMARK_ITEMS = {
    length: generate_text(length, length) for length in (*range(15, 60), 700)
}


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


def test_sliding_fingerprints_match_per_window_computation():
    rng = np.random.default_rng(0)
    hashes = np.append(
        np.full(9_000, 2**64 - 1, np.uint64),
        rng.integers(2**64, size=3_000, dtype=np.uint64),
    )
    lengths = np.append(np.full(9_000, 50), rng.integers(1, 12, size=3_000))
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int)
    signed_weights = (2 * bits - 1) * np.minimum(lengths, 8)[:, None]
    expected = [
        np.packbits(signed_weights[start : start + 256].sum(axis=0) > 0).view(
            np.uint64
        )[0]
        for start in range(11_745)
    ]
    votes = compute_cumulative_votes(hashes, lengths)
    assert compute_fingerprints(votes[:-256], votes[256:]).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 8, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    queries = np.tile(fingerprints, 20) ^ np.packbits(
        rng.random((4_000, 64)) < (radius + 0.5) / 64
    ).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        np.column_stack(HammingIndex(fingerprints, radius).search(queries)), expected
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(threshold=0.6, shingle_words=3, bytes_per_pass=8_000)],
)
def test_locates_injected_items_without_flagging_clean_documents(
    spark, as_if_large, matching
):
    def add_context(passage: str, seed: int) -> str:
        return f"{generate_text(1_000 + seed, 30)} {passage} {generate_text(2_000 + seed, 30)}"

    rows = [
        (item, add_context(text.upper().replace(" ", ",\n"), item))
        for item, text in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (1_000 + item, add_context(replace_words_at(text, [item // 2]), item))
        for item, text in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (2_000 + item, add_context(" ".join(text.split()[::-1]), item))
        for item, text in BENCHMARK_ITEMS.items()
    ]
    rows += [
        (3_000 + item, add_context(" ".join(text.split()[:6]), item))
        for item, text in BENCHMARK_ITEMS.items()
    ]
    report = build_contamination_report(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS.items()), matching
    )
    matches_by_doc = {
        row.doc_id: row.matches for row in report.collect() if row.contaminated
    }
    assert all(
        matches_by_doc[item] == [(item, 1, 30, 30 + item)] for item in BENCHMARK_ITEMS
    )
    overlap_ratios = {
        1_000 + item: 1 - matching.shingle_words / (item - matching.shingle_words + 1)
        for item in BENCHMARK_ITEMS
    }
    assert (
        np.mean(
            [
                doc_id in matches_by_doc
                for doc_id, ratio in overlap_ratios.items()
                if ratio > matching.threshold
            ]
        )
        >= 0.95
    )
    assert not any(
        doc_id in matches_by_doc
        for doc_id, ratio in overlap_ratios.items()
        if ratio < matching.threshold
    )
    assert max(matches_by_doc) < 2_000


def test_shared_template_alone_is_not_contamination(spark):
    template = generate_text(1, 40)
    items = [
        (item, f"{template} {generate_text(100 + item, 8)}") for item in range(400)
    ]
    docs = documents(
        spark, [(1, items[7][1]), (2, f"{template} {generate_text(2, 8)}")]
    )
    report = build_contamination_report(docs, benchmark(spark, items))
    assert dict(report.select("doc_id", "matches.item_id").collect()) == {1: [7], 2: []}


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, BENCHMARK_ITEMS[20]),
        (1, BENCHMARK_ITEMS[20]),
        (None, "Two words"),
        (2, None),
        (3, "?!"),
    ]
    halves = [
        " ".join(BENCHMARK_ITEMS[20].split()[part])
        for part in (slice(10), slice(10, 20))
    ]
    clean = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "two other words"),
        (3, "?!"),
        *enumerate(halves, 4),
        (9, "two"),
    ]
    truncated_item = " ".join(BENCHMARK_ITEMS[20].split()[:-1])
    contaminated = [
        (None, "just two words"),
        (3, truncated_item),
        *[(6, BENCHMARK_ITEMS[20])] * 2,
        (7, f"{generate_text(3, 300_000)} {BENCHMARK_ITEMS[20]}"),
    ]
    remaining = drop_contaminated(
        documents(spark, clean + contaminated), benchmark(spark, items)
    )
    assert collect_multiset(remaining) == collect_multiset(documents(spark, clean))


def test_empty_tables(spark):
    assert build_contamination_report(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS.items())
    ).isEmpty()
    assert build_contamination_report(
        documents(spark, [(1, "a")]), benchmark(spark, [])
    ).collect() == [(1, False, 0, [])]
