"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of a text, or of all texts in a language. The out-of-place distance from a
document to a language is the sum of the rank differences of the document's n-grams between the two profiles.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, struct

from tallyweave.llm.batches import Batches, concat_ranges, rebatch_by_text_size
from tallyweave.llm.words import find_sorted
from tallyweave.plans.ranking import with_running_total
from tallyweave.plans.scratch import materialize, scratch_scope
from tallyweave.plans.sizes import require_positive

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Code points fit in 21 bits, so n-grams of up to three characters get collision-free keys. Longer ones are hashed.
_HASH_BASE = np.uint64(2**21 + 17)
_MAX_BUFFERED_COUNTS = 2**21


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as an inverted index over n-grams.

    ``grams[g]`` has rank ``ranks[e]`` in ``languages[owners[e]]``, for ``e`` in ``range(starts[g], starts[g + 1])``.
    """

    languages: list[str]
    grams: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int

    def distances(self, profile: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance to each language. Missing n-grams get the maximum penalty, ``size``."""
        gram_indices = find_sorted(self.grams, profile)
        doc_ranks = np.flatnonzero(gram_indices >= 0)
        entry_starts = self.starts[gram_indices[doc_ranks]]
        entry_counts = self.starts[gram_indices[doc_ranks] + 1] - entry_starts
        entries = concat_ranges(entry_starts, entry_counts)
        penalty_reductions = np.maximum(
            self.size
            - np.abs(self.ranks[entries] - np.repeat(doc_ranks, entry_counts)),
            0,
        )
        return len(profile) * self.size - np.bincount(
            self.owners[entries], penalty_reductions, len(self.languages)
        )


def train_language_profiles(
    docs: DataFrame, size: int = 3_000, longest_gram: int = 4
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, using the full ``text`` of every row.

    Rows with a null language or text are skipped, duplicate rows are counted each time, and ties are broken by n-gram.
    The profiles are sent to every task, so more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
    """
    require_positive("longest_gram", longest_gram)
    labelled_df = docs.select(col("lang").cast("string"), "text").dropna()
    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_ngrams_by_language(batches, longest_gram),
        "lang string, gram long, cnt long",
    )
    sort_key = struct((-F.sum("cnt")).alias("rarity"), "gram").alias("order")
    with scratch_scope():
        counts_df = partial_counts_df.groupBy("lang", "gram").agg(
            sort_key, lit(1).alias("one")
        )
        ranked_df = with_running_total(counts_df, "lang", "order", "one", "pos")
        top_grams_df = materialize(
            ranked_df.filter(col("pos") <= size).select("lang", "gram", "pos")
        )
        if top_grams_df.filter(col("pos") == 1).count() > MAX_LANGUAGES:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
        entries = top_grams_df.toArrow().sort_by(
            [("gram", "ascending"), ("lang", "ascending")]
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    grams, entry_starts = np.unique(entries["gram"].to_numpy(), return_index=True)
    ranks = entries["pos"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(),
        grams,
        np.append(entry_starts, len(ranks)),
        language_indices,
        ranks,
        size,
        longest_gram,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, size: int = 400
) -> DataFrame:
    """Predict each row's language from its top ``size`` n-grams, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the relative distance margin over the runner-up. Ties go to the first language by name,
    with score 0. The prediction is ``und`` with score 0 if the text is null or has no letters, or if ``profiles`` has
    no languages. Ids are passed through, so they may be null or non-unique. Texts are never truncated. Other columns
    are ignored, and empty input produces no rows.
    """
    require_positive("size", size)

    def predict_partition(batches: Batches) -> Batches:
        letter_table = _build_letter_table()
        for batch in rebatch_by_text_size(batches):
            predictions = [
                _predict_language(text or "", letter_table, profiles, size)
                for text in batch["text"].to_pylist()
            ]
            languages, scores = zip(*predictions, strict=True)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts_df = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts_df.mapInArrow(
        predict_partition, "doc_id bigint, lang_pred string, score double"
    )


def _predict_language(
    text: str, letter_table: np.ndarray, profiles: LanguageProfiles, size: int
) -> tuple[str, float]:
    grams, counts = _count_ngrams(text, letter_table, profiles.longest_gram)
    if not len(grams) or not profiles.languages:
        return UNDETERMINED, 0.0
    top_indices = np.sort((-counts << 32) + np.arange(len(grams)))[:size] % 2**32
    distances = profiles.distances(grams[top_indices])
    nearest, second_nearest = sorted([*distances, len(top_indices) * profiles.size])[:2]
    return profiles.languages[distances.argmin()], (
        float(1 - nearest / second_nearest) if second_nearest else 0.0
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, ord(" "))


def _count_ngrams(
    text: str, letter_table: np.ndarray, longest_gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted n-gram keys and counts for a text's words, lowercased and padded with a space on each side."""
    code_points = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    ).astype(np.uint64)
    is_letter = code_points != ord(" ")
    grams = [code_points[is_letter]]
    keys = code_points
    in_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, longest_gram + 1):
        keys = keys[:-1] * _HASH_BASE + code_points[length - 1 :]
        grams.append(keys.compress(in_word))
        in_word = in_word[:-1] & is_letter[length - 1 : -1]
    return np.unique(np.concatenate(grams).view(np.int64), return_counts=True)


def _count_ngrams_by_language(
    batches: Batches, longest_gram: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, pre-aggregating within the task in a bounded buffer."""
    letter_table = _build_letter_table()
    buffered = defaultdict(list)
    n_buffered = 0
    for batch in rebatch_by_text_size(batches):
        texts_by_language = defaultdict(list)
        for language, text in zip(
            batch["lang"].to_pylist(),
            batch["text"].cast(pa.binary()).to_pylist(),
            strict=True,
        ):
            texts_by_language[language].append(text)
        for language, texts in texts_by_language.items():
            grams, counts = _count_ngrams(
                b" ".join(texts).decode(errors="replace"), letter_table, longest_gram
            )
            buffered[language].append((grams, counts))
            n_buffered += len(grams)
        if n_buffered > _MAX_BUFFERED_COUNTS:
            yield from map(_merge_ngram_counts, buffered.keys(), buffered.values())
            buffered, n_buffered = defaultdict(list), 0
    yield from map(_merge_ngram_counts, buffered.keys(), buffered.values())


def _merge_ngram_counts(
    language: str, parts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    grams, counts = map(np.concatenate, zip(*parts, strict=True))
    grams, gram_indices = np.unique(grams, return_inverse=True)
    total_counts = np.bincount(gram_indices, counts, len(grams)).astype(np.int64)
    return pa.record_batch(
        {"lang": pa.repeat(language, len(grams)), "gram": grams, "cnt": total_counts}
    )
