"""Two disjoint feature views of a document, and a classifier that can be trained on either.

The *content* view has text features: words, stems, character composition and repetition. The *metadata* view has
features that a crawler records without analysing the text: source, language, size, line count and compression
ratio.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tallyweave.llm.batches import pack_rows, concat_ranges, unpack_rows
from tallyweave.llm.logistic import fit_logistic
from tallyweave.llm.words import distinct, find_sorted, run_hashes, split_plain_words

VIEWS = ("content", "metadata")
VIEW_TYPE = "struct<measures: binary, tokens: binary>"

_TOKEN_HASH_BUCKETS = 2**31
_PREFILTER_BUCKETS = 2**18
_STEM_BYTES = 5
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
]
_STEP_QUANTILES = [0.01, 0.03, 0.1, 0.25, 0.5, 0.75, 0.9, 0.97, 0.99]
_MAX_TOKEN_FEATURES = 128
# G-test critical values for p = 1e-4 and p = 1e-5.
_EVIDENCE_TO_POOL = 15.1
_EVIDENCE_FOR_OWN_SLOPE = 19.5
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class View:
    """Features for a batch of documents.

    Document ``d`` has the numeric features ``measures[d]`` and the distinct ``tokens[offsets[d]:offsets[d + 1]]``.
    """

    measures: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> "View":
        numeric = unpack_rows(column.field("measures"), np.float32)[0].reshape(
            len(column), -1
        )
        return cls(numeric, *unpack_rows(column.field("tokens"), np.int32))

    def to_arrow(self) -> pa.StructArray:
        fields = [pack_rows(self.measures), pack_rows(self.tokens, self.offsets)]
        return pa.StructArray.from_arrays(fields, ["measures", "tokens"])

    def take(self, rows: np.ndarray) -> "View":
        counts = np.diff(self.offsets)[rows]
        tokens = self.tokens[concat_ranges(self.offsets[:-1][rows], counts)]
        return View(
            self.measures[rows], tokens, np.cumulative_sum(counts, include_initial=True)
        )


def extract_views(docs: pa.RecordBatch) -> dict[str, View]:
    """Extract both feature views from a batch with the columns ``text``, ``lang``, ``source`` and ``n_chars``."""
    texts = docs["text"].fill_null("")
    return {"content": _extract_content_view(texts), "metadata": _metadata(docs, texts)}


def _extract_content_view(texts: pa.Array) -> View:
    words = split_plain_words(texts)
    n_docs = len(texts)
    counts, hashes = words.counts, words.hashes()
    doc_idx = np.repeat(np.arange(n_docs), counts)

    def distinct_buckets(
        rows: np.ndarray, values: np.ndarray, n_buckets: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document index, hash bucket) pairs."""
        return np.divmod(
            distinct(rows * n_buckets + (values.view(np.int64) & (n_buckets - 1))),
            n_buckets,
        )

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        rows, starts = words.windows(width)
        n_distinct = np.bincount(
            distinct_buckets(rows, run_hashes(hashes, starts, width), 2**40)[0],
            minlength=n_docs,
        )
        total = np.bincount(rows, minlength=n_docs)
        return (total - n_distinct) / np.maximum(total, 1)

    adjacent_repeat_docs = doc_idx[1:][
        (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1])
    ]
    data, bounds = unpack_rows(texts, np.uint8)
    byte_counts = np.array(
        [
            np.bincount(doc_bytes, minlength=256)
            for doc_bytes in np.split(data, bounds[1:-1])
        ]
    )
    n_bytes = np.maximum(np.diff(bounds), 1)
    n_words = np.maximum(counts, 1)
    numeric = [
        *(
            byte_counts[:, list(chars.encode())].sum(axis=1) / n_bytes
            for chars in _CHARACTER_CLASSES
        ),
        *map(duplicate_ngram_ratio, (1, 4)),
        np.bincount(adjacent_repeat_docs, minlength=n_docs) / n_words,
        np.bincount(doc_idx, words.ends - words.starts, n_docs) / n_words,
    ]
    stems = words.hashes(_STEM_BYTES)
    is_stemmed = stems != hashes
    token_docs, tokens = distinct_buckets(
        np.append(doc_idx, doc_idx[is_stemmed]),
        np.append(hashes, stems[is_stemmed]),
        _TOKEN_HASH_BUCKETS,
    )
    offsets = np.searchsorted(token_docs, np.arange(n_docs + 1))
    return View(
        np.column_stack(numeric).astype(np.float32), tokens.astype(np.int32), offsets
    )


def _metadata(docs: pa.RecordBatch, texts: pa.Array) -> View:
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_size = np.array(
        [len(compress(text)) for text in texts.cast(pa.binary()).to_pylist()]
    )
    size = pc.binary_length(texts).to_numpy()
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    n_chars = np.maximum(
        pc.coalesce(docs["n_chars"], pc.utf8_length(texts)).to_numpy(), 0
    )
    numeric = np.log1p([n_chars, n_lines, size / n_lines, size / compressed_size]).T
    tags = [
        f"{name}={value!r}"
        for row in docs.select(["source", "lang"]).to_pylist()
        for name, value in row.items()
    ]
    tokens = np.array(
        [zlib.crc32(tag.encode()) % _TOKEN_HASH_BUCKETS for tag in tags], np.int32
    )
    return View(numeric.astype(np.float32), tokens, np.arange(len(docs) + 1) * 2)


class ViewClassifier:
    """Logistic regression on a view's numeric features, their quantile threshold indicators and informative tokens."""

    def __init__(self, view: View, targets: np.ndarray, weights: np.ndarray):
        self._lexicon = _Lexicon(view, targets)
        numeric, has_token = self._lexicon.features(view, own_targets=targets)
        self._steps = np.quantile(numeric, _STEP_QUANTILES, axis=0)
        self._centre = numeric.mean(axis=0)
        self._spread = numeric.std(axis=0) + 1e-3
        self._slopes, self._intercept = fit_logistic(
            self._design(numeric, has_token), targets, weights, _RIDGE_PENALTY
        )

    def log_odds(self, view: View) -> np.ndarray:
        return (
            self._design(*self._lexicon.features(view)) @ self._slopes + self._intercept
        )

    def _design(self, numeric: np.ndarray, has_token: np.ndarray) -> np.ndarray:
        z_scores = np.clip((numeric - self._centre) / self._spread, -5, 5)
        above_quantile = (numeric[:, None] > self._steps).reshape(len(numeric), -1)
        # Tokens have already passed feature selection, so scale them up to reduce their effective ridge penalty.
        return np.hstack([z_scores, above_quantile, np.float32(3) * has_token])


class _Lexicon:
    """Tokens associated with the target according to a G-test, with their naive Bayes weights.

    The most significant tokens each get a feature column. A label may also depend on hundreds of words that are too
    rare to fit individually, such as insults in a low-resource language, so all token weights are also pooled into
    a few numeric features.
    """

    def __init__(self, view: View, targets: np.ndarray):
        tokens, doc_freq = np.unique(view.tokens, return_counts=True)
        tokens = tokens[doc_freq > 1]
        doc_freq = doc_freq[doc_freq > 1]
        pos_tokens = np.sort(
            view.tokens[np.repeat(targets == 1, np.diff(view.offsets))]
        )
        pos_freq = np.searchsorted(pos_tokens, tokens, "right") - np.searchsorted(
            pos_tokens, tokens
        )
        neg_freq = doc_freq - pos_freq
        totals = np.bincount(targets, minlength=2)
        # Leave-one-out counts for training rows with targets 0 and 1, followed by full counts for unseen documents.
        freqs = np.maximum(
            [(neg_freq - 1, pos_freq), (neg_freq, pos_freq - 1), (neg_freq, pos_freq)],
            0,
        )
        g_stats = np.array([_g_statistic(counts, totals) for counts in freqs])
        is_significant = g_stats.max(axis=0) > _EVIDENCE_TO_POOL
        g_stats = g_stats[:, is_significant]
        rates = freqs[:, :, is_significant] / np.maximum(totals, 1)[:, None]
        log_rates = np.log(rates + 1 / len(targets))
        self._tokens = tokens[is_significant]
        self._weights = np.where(
            g_stats > _EVIDENCE_TO_POOL, log_rates[:, 1] - log_rates[:, 0], 0
        )
        top_idx = np.argsort(-g_stats[-1], kind="stable")[:_MAX_TOKEN_FEATURES]
        self._own_slopes = np.sort(
            top_idx[g_stats[-1, top_idx] > _EVIDENCE_FOR_OWN_SLOPE]
        )

    def features(
        self, view: View, own_targets: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the numeric features and a presence indicator for each of the most significant tokens.

        The view's numeric features are extended with the magnitude and density of positive and negative token weights.
        Pass ``own_targets`` for training rows to use leave-one-out weights, which treat them like unseen documents.
        """
        sizes = np.diff(view.offsets)
        doc_idx, token_idx = self._occurrences(view)
        weights = self._weights[
            -1 if own_targets is None else own_targets[doc_idx], token_idx
        ]
        pooled = np.array(
            [
                np.bincount(doc_idx, np.maximum(w, 0) ** 2, len(sizes))
                for w in (weights, -weights)
            ]
        )
        numeric = np.hstack(
            [
                view.measures,
                np.log1p(pooled).T,
                np.sqrt(pooled / np.maximum(sizes, 1)).T,
            ]
        )
        columns = find_sorted(self._own_slopes, np.arange(len(self._tokens)))[token_idx]
        has_token = np.zeros((len(sizes), len(self._own_slopes)), bool)
        has_token[doc_idx[columns >= 0], columns[columns >= 0]] = True
        return numeric.astype(np.float32), has_token

    def _occurrences(self, view: View) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and lexicon index of every token found in the lexicon.

        A bitmap prefilter skips the binary search for most other tokens.
        """
        prefilter = np.zeros(_PREFILTER_BUCKETS, bool)
        prefilter[self._tokens & (_PREFILTER_BUCKETS - 1)] = True
        candidates = np.flatnonzero(
            prefilter.take(view.tokens & (_PREFILTER_BUCKETS - 1))
        )
        token_idx = find_sorted(self._tokens, view.tokens[candidates])
        matches_per_doc = np.diff(
            np.searchsorted(candidates[token_idx >= 0], view.offsets)
        )
        return (
            np.repeat(np.arange(len(matches_per_doc)), matches_per_doc),
            token_idx[token_idx >= 0],
        )


def _g_statistic(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute each token's G-test statistic from its per-class document frequencies and the class totals."""

    def log_likelihood(observed: np.ndarray) -> np.ndarray:
        return (
            observed
            * np.log(np.maximum(observed, 1) / np.maximum(observed.sum(axis=0), 1))
        ).sum(axis=0)

    return 2 * (
        log_likelihood(counts)
        + log_likelihood(totals[:, None] - counts)
        - log_likelihood(totals)
    )
