"""Tokenize a batch of texts and hash the words without allocating a Python object per word."""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweave.llm.batches import pack_rows, concat_ranges, unpack_rows

# The operators in this package define a word as a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_NOT_PUNCTUATION = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_LEADING_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 64
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` contains the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_bytes`` bytes."""
        lengths = np.clip(self.ends - self.starts, 0, max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = lengths.astype(np.uint64) * np.uint64(_GOLDEN)
        hashes = mix_hash64(
            hashes
            ^ (uint64_view[self.starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - byte_offset
            chunk = (
                uint64_view[self.starts[pending] + byte_offset]
                & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix_hash64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for index, start in zip(pending, self.starts[pending], strict=True):
            hashes[index] = int.from_bytes(
                blake2b(
                    self.data[start : start + lengths[index]], digest_size=8
                ).digest()
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.offsets[:-1], window_counts
        )

    def single_spaced(self) -> "Words":
        """Return a copy in which each word is followed by exactly one space."""
        data = np.frombuffer(self.data, np.uint8).copy()
        data[self.ends] = ord(" ")
        lengths = self.ends - self.starts + 1
        if lengths.sum() < len(data):
            data = data[concat_ranges(self.starts, lengths)]
        ends = np.cumsum(lengths)
        return Words(data.tobytes(), ends - lengths, ends - 1, self.offsets)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word a unique id. Ids are valid only within this batch."""
        spaced = self.single_spaced()
        tokens = pack_rows(
            np.frombuffer(spaced.data, np.uint8),
            np.append(spaced.starts, len(spaced.data)),
        )
        return tokens.dictionary_encode().indices.to_numpy()


def split_words(texts: pa.Array) -> Words:
    """Split texts into matches of ``WORD_PATTERN``, without normalization. A null text has no words."""
    return _split_by_byte_class(texts, _NOT_SPACE)


def split_plain_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits. A null text has no words."""
    return _split_by_byte_class(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        ),
        _NOT_PUNCTUATION,
    )


def _split_by_byte_class(texts: pa.Array, is_word_byte: bytes) -> Words:
    delimited = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, text_starts = unpack_rows(delimited, np.uint8)
    data = data.tobytes()
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_SECOND_MIX)
    return values ^ (values >> np.uint64(31))


def run_hashes(
    hashes: np.ndarray, starts: np.ndarray, widths: int | np.ndarray
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each window ``hashes[start:start + width]``, in time independent of the width.

    This is a polynomial hash modulo 2^64: the difference of two prefix sums, divided by the power at the window start.
    """
    powers = np.cumprod(np.full(len(hashes), _GOLDEN, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_GOLDEN, -1, 2**64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(hashes * powers, include_initial=True)
    return mix_hash64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def hash_shingles(words: Words, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words has a single shingle, and an empty text has none.
    """
    word_counts = words.counts
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    widths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    shingles = run_hashes(
        words.hashes(), concat_ranges(words.offsets[:-1], shingle_counts), widths
    )
    return [
        distinct(text_shingles)
        for text_shingles in np.split(shingles, np.cumsum(shingle_counts))[:-1]
    ]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes, sorting is much faster than the hash table in ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def find_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
