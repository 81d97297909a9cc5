"""SimHash fingerprints of word windows (Charikar, 2002), and an index for searching them by Hamming distance."""

import numpy as np

from tallyweave.llm.batches import concat_ranges

BITS = 64
# Votes are summed in 16 bits, which is ample for windows up to this length.
MAX_WINDOW_WORDS = 256

_MAX_WORD_WEIGHT = 8
_BLOCKS, _BLOCK_VALUES = 4, 2**16


def compute_cumulative_votes(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute per-bit prefix sums of SimHash votes, where row ``w`` covers the words before ``w``.

    A word adds its weight for a 1 bit and subtracts it for a 0 bit. The weight is its capped length, because short
    words are the most frequent. The sums wrap on overflow, but the difference between two rows is still the exact
    vote total of the window between them.
    """
    weights = np.minimum(lengths, _MAX_WORD_WEIGHT).astype(np.uint16)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    votes = np.zeros((len(hashes) + 1, BITS), np.uint16)
    np.multiply(bits, 2 * weights[:, None], out=votes[1:])
    # Each 64-bit addition sums four 16-bit lanes (SWAR). Chunks are short enough that no lane carries into the next.
    chunk_size = (2**16 - 1) // (2 * _MAX_WORD_WEIGHT)
    for start in range(1, len(votes), chunk_size):
        lanes = votes[start : start + chunk_size].view(np.uint64)
        np.cumsum(lanes, axis=0, out=lanes)
        votes[start : start + chunk_size] += votes[start - 1]
    votes[1:] -= np.cumsum(weights, dtype=np.uint16)[:, None]
    return votes.view(np.int16)


def compute_fingerprints(start_votes: np.ndarray, end_votes: np.ndarray) -> np.ndarray:
    """Compute each window's fingerprint from the ``compute_cumulative_votes`` rows at its start and end."""
    return np.packbits(end_votes - start_votes > 0).view(np.uint64)


class HammingIndex:
    """Finds every stored fingerprint within ``radius`` bits of a query, by multi-index hashing (Norouzi et al., 2012).

    Matching fingerprints differ by at most a quarter of the radius in at least one of their four blocks. Each block
    has a table that indexes a fingerprint under every value within that distance, so a query takes four lookups.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._stored, self._radius = fingerprints, radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            neighbours = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(neighbours, minlength=_BLOCK_VALUES)
            entries = (np.argsort(neighbours, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, np.cumsum(counts) - counts, counts, entries)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and stored fingerprint index of each pair within the radius."""
        pairs = []
        for block, (has_entries, starts, counts, entries) in zip(
            _split_into_blocks(queries), self._tables, strict=True
        ):
            query_idx = np.flatnonzero(has_entries.take(block))
            values = block[query_idx].astype(np.intp)
            candidate_idx = entries[concat_ranges(starts[values], counts[values])]
            query_idx = np.repeat(query_idx, counts[values])
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._stored.take(candidate_idx))
                <= self._radius
            )
            pairs.append(
                query_idx[is_match] * len(self._stored) + candidate_idx[is_match]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), max(len(self._stored), 1))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
