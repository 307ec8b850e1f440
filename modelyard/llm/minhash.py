"""MinHash signatures and LSH band buckets, using one-permutation hashing with optimal densification.

Based on Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing" (2017).
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from modelyard.functions.batches import find_run_starts
from modelyard.llm.words import RaggedArray, splitmix64_mix

# Target per-band collision probability for a pair at the similarity threshold. Determines the band width.
BAND_AGREEMENT = 0.27
MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class Banding:
    """An LSH banding scheme that splits a signature into ``bands`` bands of ``width`` bins each."""

    bands: int
    width: int

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose a banding whose false negative rate at the given similarity is at most ``miss_rate``."""
        if not (0 < similarity <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "the similarity and the miss rate must lie between 0 and 1"
            )
        if similarity == 1:
            return cls(1, MAX_BAND_WIDTH)
        width = min(max(round(math.log(BAND_AGREEMENT, similarity)), 1), MAX_BAND_WIDTH)
        return cls(math.ceil(math.log(miss_rate, 1 - similarity**width)), width)

    @property
    def bins(self) -> int:
        """The length of a signature."""
        return self.bands * self.width

    @cached_property
    def _probes(self) -> np.ndarray:
        """The densification probe table, where entry [source, target] is ``probe_rank * bins + source``.

        Each target bin probes itself first, then the other bins in its own pseudorandom order. The
        independence of these orders is what makes the densification optimal.
        """
        hashes = splitmix64_mix(
            np.arange(1, self.bins**2 + 1, dtype=np.uint64)
        ).reshape(self.bins, self.bins)
        np.fill_diagonal(hashes, 0)
        probe_ranks = hashes.argsort(axis=0).argsort(axis=0)
        return (probe_ranks * self.bins + np.arange(self.bins)[:, None]).astype(
            np.int32
        )

    def signatures(self, fingerprint_sets: RaggedArray) -> np.ndarray:
        """Return one signature row per sorted set of fingerprints, with all zeros for an empty set.

        The hash range is split into equal bins, and each bin keeps its minimum fingerprint. An empty bin
        copies the value of the first non-empty bin in its probe sequence.
        """
        bin_ids = ((fingerprint_sets.values >> 32) * np.uint64(self.bins) >> 32).astype(
            np.int64
        )
        flat_idx = fingerprint_sets.owners() * self.bins + bin_ids
        min_idx = find_run_starts(flat_idx)
        signatures = np.zeros((len(fingerprint_sets.counts), self.bins), np.uint64)
        signatures.ravel()[flat_idx[min_idx]] = fingerprint_sets.values[min_idx]
        nonempty_bins = RaggedArray(
            bin_ids[min_idx],
            np.bincount(flat_idx[min_idx] // self.bins, minlength=len(signatures)),
        )
        for signature, source_bins in zip(signatures, nonempty_bins.each()):
            if 0 < len(source_bins) < self.bins:
                signature[:] = signature[
                    self._probes[source_bins].min(axis=0) % self.bins
                ]
        return signatures

    def buckets(self, fingerprint_sets: RaggedArray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band for each set."""
        banded = self.signatures(fingerprint_sets).reshape(-1, self.width, self.bands)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.width):
            buckets = splitmix64_mix(buckets + banded[:, row])
        return buckets.view(np.int64)
