"""Fuzzy join keys for 64-bit fingerprints: any two within Hamming distance 3 share at least one key.

The binary Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its 4,096 codewords.
A word's *nearby* codewords are those within distance 4; there are either one or six. It follows that:

- Words at distance 2 share a nearby codeword, namely the one that a word between them decodes to.
- Words at distance 1 each decode to a nearby codeword of the other.

A fingerprint is split into three segments. By the pigeonhole principle, with three differing bits either one segment
is identical and the next (cyclically) is within distance 2, or each segment differs in exactly one bit.
"""

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 of the (23, 12) Golay code.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12

# Bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

MAX_NEARBY_CODEWORDS = 6
ABSENT = -1


class GolayCode:
    def __init__(self):
        patterns = np.zeros(1, np.int64)
        for _ in range(4):
            patterns = np.union1d(
                patterns, patterns[:, None] | 1 << np.arange(WORD_BITS)
            )
        patterns = patterns[
            np.lexsort([np.bitwise_count(patterns), _syndromes(patterns)])
        ]
        syndromes = _syndromes(patterns)
        # Lookup table from syndrome to its error patterns of up to four bits, in ascending Hamming weight.
        self._errors = np.full((1 << CHECK_BITS, MAX_NEARBY_CODEWORDS), ABSENT)
        self._errors[
            syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
        ] = patterns

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of each word's nearby codewords, nearest first, padded with ``ABSENT``."""
        errors = self._errors[_syndromes(words)]
        return np.where(
            errors == ABSENT, ABSENT, (words[:, None] ^ errors) >> CHECK_BITS
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the join keys of signed 64-bit fingerprints (47 each on average) and the row index of each key."""
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS
        ]
        nearby = [self.nearby(segment) for segment in segments]

        # Combine each exact segment with the nearby codewords of the next segment.
        families = [
            _extend_keys(
                family << WORD_BITS | segment, [nearby[(family + 1) % len(segments)]]
            )
            for family, segment in enumerate(segments)
        ]

        # One differing bit per segment flips every parity, so it suffices to emit all nearby codewords for odd parity
        # and only the nearest for even. Parity differences are unchanged, so they make the key more selective.
        parities = [
            np.bitwise_count(segment).astype(np.int64) & 1 for segment in segments
        ]
        candidates = [
            np.where(
                (parity[:, None] == 1) | (np.arange(MAX_NEARBY_CODEWORDS) == 0),
                indices,
                ABSENT,
            )
            for parity, indices in zip(parities, nearby)
        ]
        families.append(
            _extend_keys(
                0b100 | (parities[0] ^ parities[1]) << 1 | parities[0] ^ parities[2],
                candidates,
            )
        )
        keys, rows = zip(*families)
        return np.concatenate(keys), np.concatenate(rows)


def _extend_keys(
    keys: np.ndarray, candidates: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each row's key with every combination of one codeword index from each array in ``candidates``."""
    rows = np.arange(len(keys))
    for indices in candidates:
        key_idx, candidate_idx = np.nonzero(indices[rows] != ABSENT)
        rows = rows[key_idx]
        keys = keys[key_idx] << INDEX_BITS | indices[rows, candidate_idx]
    return keys, rows


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (CHECK_BITS + shift) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words
