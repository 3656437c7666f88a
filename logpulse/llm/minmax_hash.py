"""Min-max hashing of word shingles, and the exact test that confirms what it suggests. Both run inside tasks.

Keeping the maximum as well as the minimum under each permutation gives two signature values for one hash
evaluation. Each agrees between two sets with the probability of their Jaccard similarity, and the two are slightly
anti-correlated, so the estimate is unbiased and varies less than that of as many minima (Ji et al., "Min-max hash for
Jaccard similarity", 2013).
"""

import math
from collections.abc import Iterable

import numpy as np

from logpulse.llm.shingles import hash_all, shingle_set, split_words

_SHINGLE_BATCH_SIZE = 2048


class MinMaxHasher:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent` / 100.

    A band has `band_rows` signature values. There are so many bands that a pair right at the threshold shares none
    with a probability of at most `miss_rate`; closer pairs are missed far less often.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        band_rows: int = 6,
        miss_rate: float = 1e-5,
        seed: int = 0,
    ):
        if (
            min(shingle_words, band_rows) < 1
            or not 0 < percent <= 100
            or not 0 < miss_rate < 1
        ):
            raise ValueError(
                "sizes must be positive, percent within (0, 100] and miss_rate within (0, 1)"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        band_misses = max(1 - (percent / 100) ** band_rows, miss_rate)
        self.bands = 2 * math.ceil(math.log(miss_rate, band_misses) / 2)
        random = np.random.default_rng(seed)
        # An odd factor and a shift permute the 32-bit numbers.
        self._factors, self._shifts = random.integers(
            2**32, size=(2, self.bands * band_rows // 2, 1), dtype=np.uint32
        )
        self._factors |= 1
        self._band_factors = (
            random.integers(2**64, size=(self.bands, band_rows), dtype=np.uint64) | 1
        )

    def shingles(self, text: bytes) -> np.ndarray:
        return shingle_set(hash_all(split_words(text)), self.shingle_words)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """The minimum under every permutation, followed by the maximum under every permutation."""
        lowest = np.full(len(self._factors), 2**32 - 1, np.uint32)
        highest = np.zeros_like(lowest)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].astype(np.uint32)
            permuted += self._shifts
            lowest = np.minimum(lowest, permuted.min(axis=1))
            highest = np.maximum(highest, permuted.max(axis=1))
        return np.concatenate([lowest, highest])

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """One key for each band. A band holds only minima or only maxima, so its values are independent."""
        return (
            (self.signature(shingles).reshape(self.bands, -1) * self._band_factors)
            .sum(axis=1)
            .view(np.int64)
        )

    def merge_components(
        self, texts: Iterable[bytes], components: np.ndarray
    ) -> np.ndarray:
        """Each text's component after all links among `texts` are followed. Merged components take the least name.

        Two texts are compared only if they share a bucket and are not connected yet. Candidates are tried in
        growing batches, so a text among thousands of its near copies costs a few comparisons.
        """
        sets = [self.shingles(text) for text in texts]
        buckets = np.array([self.buckets(shingles) for shingles in sets])
        overlaps = _IntersectionCounter(sets)
        components = components.copy()
        for text in np.flatnonzero(overlaps.sizes):
            waiting = np.flatnonzero(
                (buckets[:text] == buckets[text]).any(axis=1)
                & (overlaps.sizes[:text] > 0)
            )
            batch = 4
            while len(waiting := waiting[components[waiting] != components[text]]):
                tried = waiting[:batch]
                waiting = waiting[batch:]
                batch = 4 * batch
                shared = overlaps.shared(text, tried)
                linked = tried[
                    100 * shared
                    >= self.percent
                    * (overlaps.sizes[text] + overlaps.sizes[tried] - shared)
                ]
                if len(linked):
                    joined = components[[text, *linked]]
                    components[np.isin(components, joined)] = joined.min()
        return components


class _IntersectionCounter:
    """Exact intersection sizes among some sets, whose elements are renumbered so that a set can be a bit mask."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(elements) for elements in sets])
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self._sets = np.split(numbers, self.sizes.cumsum()[:-1])
        self._mask = np.zeros(len(distinct), bool)

    def shared(self, one: int, others: np.ndarray) -> np.ndarray:
        """How many elements set `one` shares with each of the non-empty sets `others`."""
        self._mask[self._sets[one]] = True
        inside = self._mask[np.concatenate([self._sets[other] for other in others])]
        self._mask[self._sets[one]] = False
        sizes = self.sizes[others]
        return np.add.reduceat(inside, sizes.cumsum() - sizes, dtype=np.int64)
