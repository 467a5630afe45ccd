"""MinHash signatures, LSH banding and Bayesian candidate pruning for the texts in one task.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Two signatures are compared one
batch of hashes at a time. A pair is pruned as soon as its posterior probability of meeting the
threshold is negligible. Pairs that pass every batch are verified on their full shingle sets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts match if their shingle sets, with ``shingle_words`` words per shingle, have a Jaccard
    similarity of at least ``percent``. For a pair exactly at the threshold, the false negative rate
    is at most ``miss_probability``, split evenly between banding and pruning. The rate drops
    sharply for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_probability: float = 1e-5
    n_hashes: int = 256
    batch_size: int = 32
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.percent <= 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "percent must be from 1 to 100, and miss_probability between 0 and 1"
            )
        if (
            min(self.shingle_words, self.n_hashes, self.batch_size) < 1
            or not self.band_rows
        ):
            raise ValueError(
                "sizes must be positive, and n_hashes enough for miss_probability"
            )

    @cached_property
    def band_rows(self) -> int:
        """The largest band size within the false negative budget, to minimize false positives."""

        def is_within_budget(rows: int) -> bool:
            false_negative_rate = (1 - (self.percent / 100) ** rows) ** (
                self.n_hashes // rows
            )
            return false_negative_rate <= self.miss_probability / 2

        return max(filter(is_within_budget, range(1, self.n_hashes + 1)), default=0)

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """The cumulative hashes compared and minimum matches required after each batch.

        Under a uniform prior, the posterior that the similarity is at least t after m matches in n
        hashes is P(Binomial(n + 1, t) <= m). That is at least (1 - t) times the probability that a
        pair with similarity t has at most m matches, so the cutoff below keeps the sum over all
        batches within the false negative budget.
        """
        t = self.percent / 100
        batch_ends = range(self.batch_size, self.n_hashes + 1, self.batch_size)
        cutoff = self.miss_probability / 2 * (1 - t) / max(len(batch_ends), 1)

        def compute_min_matches(n: int) -> int:
            terms = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior <= cutoff for posterior in accumulate(terms))

        return [(n, compute_min_matches(n)) for n in batch_ends]

    @cached_property
    def _coefficients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        factors, offsets = rng.integers(0, 2**32, (2, self.n_hashes), np.uint32)
        band_shape = (self.n_hashes // self.band_rows, self.band_rows)
        return factors | 1, offsets, rng.integers(0, 2**64, band_shape, np.uint64) | 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
        """
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for i in range(1, width):
            hashes = hashes * _GOLDEN_RATIO + word_hashes[i : i + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of the shingles' top 32 bits for each of ``n_hashes`` permutations."""
        factors, offsets, _ = self._coefficients
        keys = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            permuted = keys[start : start + _SHINGLE_BATCH_SIZE] * factors
            permuted += offsets
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature and band. Each band has its own hash function."""
        _, _, weights = self._coefficients
        bands = signatures[:, : weights.size].reshape(-1, *weights.shape)
        return (bands * weights).sum(axis=2).view(np.int64)

    def plausible(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the rows in ``candidates`` that pass the sequential test against row ``query``."""
        n_matches = np.zeros(len(candidates), np.int64)
        for end, min_matches in self.checkpoints:
            if not len(candidates):
                break
            batch = slice(end - self.batch_size, end)
            n_matches += (
                signatures[candidates, batch] == signatures[query, batch]
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates

    def are_linked(
        self, query_set: np.ndarray, candidate_sets: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Check which candidates meet the Jaccard threshold with the non-empty ``query_set``."""
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        is_common = (
            query_set.take(np.searchsorted(query_set, flattened), mode="clip")
            == flattened
        )
        n_common = np.add.reduceat(is_common, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * n_common >= self.percent * (len(query_set) + sizes - n_common)

    def spanning_links(
        self, texts: Sequence[bytes], components: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield verified edges, as row index pairs, that complete a spanning forest of the matches.

        ``components`` holds each text's known connected component. Pairs in the same component,
        including those merged during this call, are never compared, so a cluster of near-duplicates
        takes linear time.
        """
        shingle_sets = [self.shingles(text) for text in texts]
        signatures = np.array([self.signature(shingles) for shingles in shingle_sets])
        buckets = self.buckets(signatures)
        components = components.copy()
        for query in range(len(shingle_sets) - 1):
            candidates = (
                query + 1 + np.flatnonzero(components[query + 1 :] != components[query])
            )
            candidates = candidates[(buckets[candidates] == buckets[query]).any(axis=1)]
            candidates = self.plausible(signatures, query, candidates)
            if not len(candidates):
                continue
            for candidate in candidates[
                self.are_linked(
                    shingle_sets[query], [shingle_sets[i] for i in candidates]
                )
            ]:
                if components[candidate] != components[query]:
                    components[components == components[candidate]] = components[query]
                    yield query, candidate
