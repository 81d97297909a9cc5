"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash of the short word n-grams inside it, so equal windows have equal
minimisers. Consecutive windows usually share a minimiser and are shuffled to its bucket as one compressed string, a
super-k-mer. This shuffles about 3x the text size before compression, compared with 35x for individual 35-word
windows. Each bucket sorts its windows by their exact words and reports the duplicates.

Boilerplate would skew the buckets of a few hot minimisers, so their windows are partitioned by a hash of the whole
window instead. Duplicate strings detected within a task are flagged map-side and shuffled only once.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, length, struct

from tallyweave.llm.batches import Batches, map_sorted_groups, rebatch_by_text_size
from tallyweave.llm.rows import build_row_key
from tallyweave.llm.words import find_sorted, run_hashes, mix_hash64, split_words
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.plans.sizes import require_positive

_MINIMISER_WORDS = 5
# Sampling affects only partitioning and compression. Every window is counted regardless of the sample.
_SAMPLE_ONE_IN = 50
_MAX_HOT_MINIMISERS = 1_000_000
_DICTIONARY_BYTES = 2**16
_DICTIONARY_STRINGS = 5_000
_DICTIONARY_STRING_BYTES = 2_000
_MIN_DICTIONARY_SAMPLES = 200
_DEDUP_CACHE_BYTES = 2**25

_SPAN_SCHEMA = "row struct<doc_id: bigint, text_hash: bigint>, start int, end int"
_SHUFFLE_RECORD_SCHEMA = (
    f"{_SPAN_SCHEMA}, bucket bigint, is_repeat boolean, packed binary"
)


@dataclass(frozen=True)
class _ShufflePlan:
    """Defines how texts are split into super-k-mers, bucketed and compressed for the shuffle."""

    window_words: int
    hot_minimisers: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    dictionary: bytes = b""

    def cut(
        self, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the super-k-mers with their buckets, row indices, and start and end word positions in the text."""
        words = split_words(texts).single_spaced()
        row_idx, starts = words.windows(self.window_words)
        if not len(starts):
            return [], starts, row_idx, starts, starts
        hashes = words.hashes()
        buckets = self._minimisers(hashes)[starts]
        if (is_hot := find_sorted(self.hot_minimisers, buckets) >= 0).any():
            buckets[is_hot] = run_hashes(
                hashes, starts[is_hot], self.window_words
            ).view(np.int64)
        is_boundary = (buckets[1:] != buckets[:-1]) | (row_idx[1:] != row_idx[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        row_idx = row_idx[is_first]
        firsts = starts[is_first]
        ends = starts[is_last] + self.window_words
        byte_ranges = zip(
            words.starts[firsts].tolist(), words.ends[ends - 1].tolist(), strict=True
        )
        super_kmers = [words.data[start:end] for start, end in byte_ranges]
        return (
            super_kmers,
            buckets[is_first],
            row_idx,
            firsts - words.offsets[row_idx],
            ends - words.offsets[row_idx],
        )

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the sliding minimum of n-gram hashes, doubling the range until it covers a full window."""
        width = min(_MINIMISER_WORDS, self.window_words)
        minima = run_hashes(hashes, np.arange(len(hashes) - width + 1), width).view(
            np.int64
        )
        covered = 1
        ngrams_per_window = self.window_words - width + 1
        while shift := min(covered, ngrams_per_window - covered):
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        return minima

    def packer(self) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters.from_level(
            3, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        return zstandard.ZstdCompressor(
            dict_data=self._dictionary(), compression_params=params
        )

    def unpacker(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(
            dict_data=self._dictionary(), format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 35, hot_strings: int = 1_000
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id``, ``n_words``, ``n_removed``, ``removed`` and ``text`` per row.

    A word and its trailing whitespace are removed if the word is in a window of ``window_words`` words that also
    occurs elsewhere in the input, in the same document or another. All occurrences are removed, including the first.
    ``removed`` lists the removed spans as zero-based word positions with exclusive ends.

    Null text stays null and has no words. Text shorter than a window is unchanged. Each row is processed by its own
    text regardless of its id, so duplicate rows also count as repeats. A minimiser with about ``hot_strings`` or more
    super-k-mers is spread over many buckets to avoid skew; this doesn't affect the result. Text of any length is
    searched in full. Other columns are ignored, and empty input returns no rows.
    """
    require_positive("window_words", window_words)
    require_positive("hot_strings", hot_strings)
    rows = docs.select(build_row_key(docs).alias("row"), "text")
    plan = _plan_shuffle(rows, _ShufflePlan(window_words), hot_strings)
    # Row order determines which copy of a super-k-mer is emitted, so sort to make task retries deterministic.
    records = rows.sortWithinPartitions("row.text_hash", "row.doc_id").mapInArrow(
        lambda batches: _build_shuffle_records(batches, plan), _SHUFFLE_RECORD_SCHEMA
    )
    spans = map_sorted_groups(
        records, "bucket", lambda batch: _find_repeated_spans(batch, plan), _SPAN_SCHEMA
    )
    row_spans = materialize(
        spans.groupBy("row").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    schema = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"
    return rows.join(row_spans, "row", "left").mapInArrow(
        lambda batches: map(_remove_spans, rebatch_by_text_size(batches)), schema
    )


def _plan_shuffle(
    rows: DataFrame, base_plan: _ShufflePlan, hot_strings: int
) -> _ShufflePlan:
    def split_texts(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            super_kmers, buckets, *_ = base_plan.cut(chunk["text"])
            yield pa.record_batch(
                [pa.array(buckets), pa.array(super_kmers, pa.binary())],
                ["minimiser", "string"],
            )

    # Sample enough rows to see each hot minimiser about 20 times.
    fraction = min(1.0, max(1 / _SAMPLE_ONE_IN, 20 / hot_strings))
    with scratch_scope():
        sample = materialize(
            rows.select("text")
            .sample(fraction, seed=0)
            .mapInArrow(split_texts, "minimiser long, string binary")
        )
        frequent = (
            sample.groupBy("minimiser")
            .count()
            .filter(col("count") >= hot_strings * fraction)
        )
        hot_keys = (
            frequent.orderBy(desc("count"))
            .limit(_MAX_HOT_MINIMISERS)
            .toArrow()["minimiser"]
            .to_numpy()
        )
        dictionary_sample = sample.filter(
            length("string") <= _DICTIONARY_STRING_BYTES
        ).limit(_DICTIONARY_STRINGS)
        examples = dictionary_sample.toArrow()["string"].to_pylist()
    if len(set(examples)) < _MIN_DICTIONARY_SAMPLES:
        return replace(base_plan, hot_minimisers=np.sort(hot_keys))
    dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, examples, k=200, d=8)
    return replace(
        base_plan, hot_minimisers=np.sort(hot_keys), dictionary=dictionary.as_bytes()
    )


def _build_shuffle_records(
    batches: Batches, plan: _ShufflePlan
) -> Iterator[pa.RecordBatch]:
    """Yield compressed super-k-mers keyed by bucket, and span-only records for duplicates detected in this task."""
    compress = plan.packer().compress
    dedup_cache = set()
    cache_bytes = 0
    for chunk in rebatch_by_text_size(batches):
        super_kmers, buckets, row_idx, starts, ends = plan.cut(chunk["text"])
        if cache_bytes > _DEDUP_CACHE_BYTES:
            dedup_cache, cache_bytes = set(), 0
        counts = Counter(super_kmers)
        is_sent = np.zeros(len(super_kmers), bool)
        payloads, is_repeat = [], []
        for i, super_kmer in enumerate(super_kmers):
            if super_kmer not in dedup_cache:
                is_sent[i] = True
                payloads.append(compress(super_kmer))
                is_repeat.append(counts[super_kmer] > 1)
                if is_repeat[-1]:
                    dedup_cache.add(super_kmer)
                    cache_bytes += len(super_kmer)
        sent_spans = _build_span_batch(
            chunk["row"], row_idx[is_sent], starts[is_sent], ends[is_sent]
        )
        yield _with_shuffle_columns(sent_spans, buckets[is_sent], is_repeat, payloads)
        repeats = _build_span_batch(
            chunk["row"],
            *_merge_spans(row_idx[~is_sent], starts[~is_sent], ends[~is_sent]),
        )
        doc_ids, text_hashes = (
            part.fill_null(0).to_numpy() for part in repeats["row"].flatten()
        )
        yield _with_shuffle_columns(
            repeats, doc_ids ^ text_hashes, [True] * len(repeats), [None] * len(repeats)
        )


def _build_span_batch(
    rows: pa.Array, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "row": rows.take(row_idx),
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _with_shuffle_columns(
    spans: pa.RecordBatch, buckets: np.ndarray, is_repeat: list, payloads: list
) -> pa.RecordBatch:
    extra_cols = [
        pa.array(buckets),
        pa.array(is_repeat, pa.bool_()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.record_batch(
        [*spans.columns, *extra_cols],
        [*spans.column_names, "bucket", "is_repeat", "packed"],
    )


def _find_repeated_spans(records: pa.RecordBatch, plan: _ShufflePlan) -> pa.RecordBatch:
    """Return the spans of repeated windows. The batch must contain complete buckets."""
    decompress = plan.unpacker().decompress
    width = plan.window_words
    words = split_words(
        pa.array(
            [blob and decompress(blob) for blob in records["packed"].to_pylist()],
            pa.binary(),
        )
    )
    row_idx, starts = words.windows(width)
    repeat_idx = _find_repeated_windows(words.numbers(), starts, width)
    row_idx = row_idx[repeat_idx]
    starts = starts[repeat_idx]
    starts += records["start"].to_numpy()[row_idx] - words.offsets[row_idx]
    bucket_repeats = _build_span_batch(
        records["row"], *_merge_spans(row_idx, starts, starts + width)
    )
    map_side_repeats = records.filter(records["is_repeat"]).select(
        bucket_repeats.column_names
    )
    return pa.concat_batches(
        [bucket_repeats, map_side_repeats.cast(bucket_repeats.schema)]
    )


def _find_repeated_windows(
    word_ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of duplicate windows. Sort by hash to find candidates, then by word ids to verify them."""
    hashes = run_hashes(mix_hash64(word_ids.astype(np.uint64)), starts, width)
    candidates = np.flatnonzero(_is_duplicated(hashes))
    if not len(candidates):
        return candidates
    windows = sliding_window_view(word_ids, width)[starts[candidates]]
    return candidates[
        _is_duplicated(windows.view(f"S{width * word_ids.itemsize}").ravel())
    ]


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _merge_spans(
    row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row. The result is sorted by row and start position."""
    if not len(row_idx):
        return row_idx, starts, ends
    start_keys = np.sort((row_idx << 32) + starts)
    end_keys = np.sort((row_idx << 32) + ends)
    gaps = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[np.append(True, gaps)]
    end_keys = end_keys[np.append(gaps, True)]
    return start_keys >> 32, start_keys % 2**32, end_keys % 2**32


def _remove_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(chunk["text"])
    rows = np.arange(len(chunk))
    row_idx = np.repeat(rows, chunk["spans"].value_lengths().fill_null(0).to_numpy())
    row_idx, starts, ends = _merge_spans(
        row_idx, *(part.to_numpy() for part in chunk["spans"].flatten().flatten())
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(chunk) + 1))

    texts = chunk["text"].cast(pa.binary()).to_pylist()
    for row in rows[np.diff(span_offsets) > 0]:
        text, span_slice = texts[row], slice(span_offsets[row], span_offsets[row + 1])
        byte_pos = words.starts[words.offsets[row] : words.offsets[row + 1]]
        byte_pos = np.append(
            byte_pos - byte_pos[0] + len(text) - len(text.lstrip()), len(text)
        )
        keep_ranges = zip(
            [0, *byte_pos[ends[span_slice]]],
            [*byte_pos[starts[span_slice]], len(text)],
            strict=True,
        )
        texts[row] = b"".join(text[start:end] for start, end in keep_ranges)

    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": chunk["row"].field("doc_id"),
            "n_words": words.counts,
            "n_removed": np.bincount(row_idx, ends - starts, len(chunk)).astype(
                np.int64
            ),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
