"""Detect benchmark contamination in documents, including reformatted or lightly edited passages.

Benchmark items are bucketed by length. For each bucket, a window of that size slides over every document one word
at a time, and its SimHash is looked up in an index of item fingerprints. Candidates are then verified by weighted
shingle containment: the document span aligned with the whole item must contain enough of the item's shingle weight.
Shingles are IDF-weighted, so template text shared across a benchmark contributes little.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    log1p,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyweave.llm.batches import Batches, runs, rebatch_by_text_size
from tallyweave.llm.rows import build_row_key
from tallyweave.llm.simhash import (
    BITS,
    MAX_WINDOW_WORDS,
    HammingIndex,
    compute_fingerprints,
    compute_cumulative_votes,
)
from tallyweave.llm.words import (
    Words,
    find_sorted,
    run_hashes,
    hash_shingles,
    split_plain_words,
)
from tallyweave.plans.scratch import keeps_only_result, materialize
from tallyweave.plans.sizes import require_positive
from tallyweave.plans.skew import lookup_join

# Maximum ratio of an item's length to the window size of its bucket.
_LENGTH_BUCKET_RATIO = 1.25
_WINDOW_BATCH_SIZE = 2**13
_MATCH_SCHEMA = "row struct<doc_id: bigint, text_hash: bigint>, item_id bigint, similarity double, start bigint, end bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document passages against benchmark items.

    The defaults tolerate about one changed word in 25; shorter shingles and a lower ``threshold`` tolerate more.
    At the default Hamming ``radius``, each window is compared with 1% of the fingerprints in its bucket. For very large
    benchmarks, a radius of 7 lowers that to 0.1% and 3 to 0.006%. Each task holds about ``bytes_per_pass`` of benchmark
    text in memory; larger benchmarks take multiple passes.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    radius: int = 11
    bytes_per_pass: int = 2**22

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 <= self.radius <= BITS):
            raise ValueError(
                f"threshold must be above 0 and at most 1, and radius from 0 to {BITS}"
            )
        require_positive("shingle_words", self.shingle_words)
        require_positive("bytes_per_pass", self.bytes_per_pass)


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` (or 0) and ``matches`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. Matching ignores case, punctuation and whitespace. ``matches``
    lists the best span per item (the earliest on ties) as ``item_id``, ``similarity`` and zero-based, end-exclusive
    word offsets. Null texts and texts with no words never match, on either side. An item shorter than a shingle must
    appear in full. Duplicate items count once. Ids are passed through, so they may be null or non-unique. Texts are
    never truncated, and other columns are ignored. Empty ``docs`` produces no rows, and an empty ``benchmark`` marks
    every document as clean.
    """
    match = struct("item_id", "similarity", "start", "end")
    matches_by_row = _find_matches(docs, benchmark, matching).groupBy("row")
    matches_df = matches_by_row.agg(
        F.max("similarity").alias("similarity"),
        sort_array(collect_set(match)).alias("matches"),
    )
    return (
        docs.select(build_row_key(docs).alias("row"))
        .join(matches_df, "row", "left")
        .select(
            "row.doc_id",
            col("similarity").isNotNull().alias("contaminated"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
            coalesce("matches", array()).alias("matches"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``build_contamination_report`` would flag, preserving all columns."""
    contaminated_df = materialize(
        _find_matches(docs, benchmark, matching).select("row").distinct()
    )
    return docs.join(
        contaminated_df, build_row_key(docs) == contaminated_df["row"], "left_anti"
    )


@keeps_only_result
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    text_col = make_valid_utf8("text").alias("text")
    items_df = materialize(
        _build_weighted_shingles(
            benchmark.select("item_id", text_col), matching.shingle_words
        )
    )
    n_passes = ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1)
        / matching.bytes_per_pass
    )
    keyed_docs_df = docs.select(build_row_key(docs).alias("row"), text_col)

    def run_pass(pass_index: int) -> DataFrame:
        pass_items = items_df.filter(
            pmod(F.hash("item"), lit(n_passes)) == pass_index
        ).toArrow()

        def search_partition(batches: Batches) -> Batches:
            return map(
                _ItemIndex(pass_items, matching).matches, rebatch_by_text_size(batches)
            )

        return materialize(keyed_docs_df.mapInArrow(search_partition, _MATCH_SCHEMA))

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _build_weighted_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each distinct ``item`` that contains words, with its ``text`` and sorted, IDF-weighted ``shingles``."""

    @arrow_udf("array<bigint>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = hash_shingles(split_plain_words(texts), shingle_words)
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets], pa.list_(pa.int64())
        )

    item_key = struct(
        col("item_id").cast("bigint").alias("item_id"),
        xxhash64("text").alias("text_hash"),
    )
    items_df = materialize(benchmark.select(item_key.alias("item"), "text").distinct())
    item_shingles_df = materialize(
        benchmark.select(
            item_key.alias("item"), explode(extract_shingles("text")).alias("shingle")
        ).distinct()
    )
    weights_df = item_shingles_df.groupBy("shingle").agg(
        log1p(items_df.count() / count("*")).alias("weight")
    )
    shingles_by_item = lookup_join(item_shingles_df, weights_df, ["shingle"]).groupBy(
        "item"
    )
    shingles_col = sort_array(collect_list(struct("shingle", "weight"))).alias(
        "shingles"
    )
    return shingles_by_item.agg(shingles_col).join(items_df, "item")


class _ItemIndex:
    """Per-task search index over the benchmark items of one pass."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._ids = items["item"].combine_chunks().field("item_id")
        shingle_lists = items["shingles"].combine_chunks()
        split_points = np.cumsum(shingle_lists.value_lengths().to_numpy())
        self._shingles, self._weights = (
            np.split(field.to_numpy(), split_points)
            for field in shingle_lists.flatten().flatten()
        )
        words = split_plain_words(items["text"].combine_chunks())
        self._lengths = words.counts
        hashes = words.hashes()
        weights = words.ends - words.starts
        self._classes = []
        for size, item_indices, offsets in _bucket_by_length(self._lengths):
            windows = [
                slice(start, start + size)
                for start in words.offsets[item_indices] + offsets
            ]
            votes = np.array(
                [
                    compute_cumulative_votes(hashes[window], weights[window])[-1].copy()
                    for window in windows
                ]
            )
            self._classes.append(
                (
                    size,
                    item_indices,
                    offsets,
                    HammingIndex(compute_fingerprints(0, votes), matching.radius),
                )
            )

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the best verified span for each matching document-item pair."""
        words = split_plain_words(batch["text"])
        hashes = words.hashes()
        candidates = np.concatenate(
            [np.empty((0, 3), np.int64), *self._candidates(words, hashes)]
        )
        doc_indices, item_indices, starts = np.unique(candidates, axis=0).T
        verified = []
        for pair_slice in runs(doc_indices * len(self._lengths) + item_indices):
            doc_index = doc_indices[pair_slice.start]
            item_index = item_indices[pair_slice.start]
            doc_hashes = hashes[words.offsets[doc_index] : words.offsets[doc_index + 1]]
            similarity, start, end = self._verify(
                doc_hashes, item_index, starts[pair_slice]
            )
            if similarity >= self._matching.threshold:
                verified.append((doc_index, item_index, similarity, start, end))
        verified = np.array(
            verified,
            [
                ("text", int),
                ("item", int),
                ("similarity", float),
                ("start", int),
                ("end", int),
            ],
        )
        key_cols = {
            "row": batch["row"].take(verified["text"]),
            "item_id": self._ids.take(verified["item"]),
        }
        return pa.record_batch(
            key_cols | {name: verified[name] for name in ("similarity", "start", "end")}
        )

    def _candidates(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield arrays of candidates as (document index, item index, word offset where the item would start)."""
        word_lengths = words.ends - words.starts
        word_counts = words.counts
        doc_starts = words.offsets[:-1]
        for batch_start in range(0, len(hashes), _WINDOW_BATCH_SIZE):
            batch_slice = slice(
                batch_start, batch_start + _WINDOW_BATCH_SIZE + MAX_WINDOW_WORDS
            )
            votes = compute_cumulative_votes(
                hashes[batch_slice], word_lengths[batch_slice]
            )
            starts_in_batch = (
                (word_counts > 0)
                & (batch_start <= doc_starts)
                & (doc_starts < batch_start + _WINDOW_BATCH_SIZE)
            )
            for size, item_indices, offsets, index in self._classes:
                end_votes = votes[size : size + _WINDOW_BATCH_SIZE]
                windows, hits = index.search(
                    compute_fingerprints(votes[: len(end_votes)], end_votes)
                )
                doc_indices = (
                    np.searchsorted(words.offsets, batch_start + windows, "right") - 1
                )
                starts = batch_start + windows - doc_starts[doc_indices]
                yield np.column_stack(
                    [doc_indices, item_indices[hits], starts - offsets[hits]]
                )[starts + size <= word_counts[doc_indices]]
                # Documents shorter than the window are looked up by their full-text fingerprint.
                if len(
                    short_docs := np.flatnonzero(starts_in_batch & (word_counts < size))
                ):
                    positions = doc_starts[short_docs] - batch_start
                    doc_indices, hits = index.search(
                        compute_fingerprints(
                            votes[positions], votes[positions + word_counts[short_docs]]
                        )
                    )
                    yield np.column_stack(
                        [
                            short_docs[doc_indices],
                            item_indices[hits],
                            np.zeros_like(hits),
                        ]
                    )

    def _verify(
        self, hashes: np.ndarray, item_index: int, starts: np.ndarray
    ) -> tuple[float, int, int]:
        """Score item-length spans at ``starts`` by weighted containment and return the best (score, start, end)."""
        span_length = min(self._lengths[item_index], len(hashes))
        shingle_size = min(self._matching.shingle_words, span_length)
        starts = np.unique(np.clip(starts, 0, len(hashes) - span_length))
        hashes = hashes[starts[0] : starts[-1] + span_length]
        shingles = run_hashes(
            hashes, np.arange(len(hashes) - shingle_size + 1), shingle_size
        ).view(np.int64)
        shingle_indices = find_sorted(self._shingles[item_index], shingles)
        weights = self._weights[item_index]

        def compute_containment(start: int) -> float:
            is_present = np.zeros(len(weights) + 1, bool)
            is_present[
                shingle_indices[start - starts[0] :][: span_length - shingle_size + 1]
            ] = True
            return weights[is_present[:-1]].sum() / weights.sum()

        best_start = max(starts, key=compute_containment)
        return compute_containment(best_start), best_start, best_start + span_length


def _bucket_by_length(
    lengths: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each bucket's window size, and the item index and offset of each window. Windows cover items in full."""
    remaining = np.flatnonzero(lengths > 0)
    while len(remaining):
        size = min(int(lengths[remaining].min()), MAX_WINDOW_WORDS)
        in_bucket = (lengths[remaining] <= size * _LENGTH_BUCKET_RATIO) | (
            size == MAX_WINDOW_WORDS
        )
        windows = [
            (item_index, min(offset, lengths[item_index] - size))
            for item_index in remaining[in_bucket]
            for offset in range(0, lengths[item_index], size)
        ]
        yield size, *np.array(windows).T
        remaining = remaining[~in_bucket]
