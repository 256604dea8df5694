"""Order MinHash (Marçais et al., 2019): a locality-sensitive hash for edit distance.

A k-mer here is a sequence of k consecutive words. Each is labelled with its occurrence index, so
repeats are distinct. Every hash function selects its lowest-ranked labelled k-mers, which are
combined in text order to form one sketch entry. Two texts share an entry only if they contain the
selected k-mers in the same order, whereas plain MinHash ignores order.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
from xxhash import xxh32_intdigest, xxh64_intdigest

from bankloom.llm.tasks import split_words

# Hash functions are applied in chunks to limit each rank matrix to roughly this many cells.
_MAX_CHUNK_CELLS = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketcher and its parameters.

    Texts whose k-mers have Jaccard similarity J, in the same order, share an entry with a
    probability of about 1 - (1 - J ** kmers_per_entry) ** entries. With the defaults that is 98%
    at J = 0.3, 99.9999% at 0.5, and effectively 100% at 0.8.
    """

    kmer_words: int = 5
    kmers_per_entry: int = 2
    entries: int = 48

    def sketch(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sketch entries for the output of `hash_words`, or an empty array if no words.

        A text shorter than `kmer_words` is treated as a single k-mer.
        """
        if not len(word_hashes):
            return np.empty(0, np.int64)
        kmers = hash_labelled_kmers(word_hashes, min(self.kmer_words, len(word_hashes)))
        chunk_size = max(1, _MAX_CHUNK_CELLS // len(kmers))
        seed_chunks = [
            self._seeds[start : start + chunk_size]
            for start in range(0, self.entries, chunk_size)
        ]
        positions = np.concatenate(
            [self._lowest_places(kmers, seeds) for seeds in seed_chunks]
        )
        entries = self._seeds
        for kmer_indices in np.sort(positions, axis=1).T:
            entries = _mix_hashes(entries + kmers[kmer_indices])
        return entries.view(np.int64)

    @cached_property
    def _seeds(self) -> np.ndarray:
        return np.array(
            [xxh64_intdigest(b"", seed) for seed in range(self.entries)], np.uint64
        )

    def _lowest_places(self, kmers: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        # Multiplying by an odd number permutes the k-mer hashes, which are already well mixed.
        ranks = (seeds | np.uint64(1))[:, None] * kmers
        positions = np.empty(
            (len(seeds), min(self.kmers_per_entry, len(kmers))), np.intp
        )
        for column in positions.T:
            column[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(seeds)), column] = np.iinfo(np.uint64).max
        return positions


def hash_words(text: str) -> np.ndarray:
    """Return a 32-bit hash of each word, ignoring case and surrounding punctuation."""
    words = split_words(text)
    return np.fromiter(map(xxh32_intdigest, words), np.uint32, len(words))


def hash_labelled_kmers(word_hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash each sequence of `k` consecutive words together with its occurrence index."""
    num_kmers = len(word_hashes) - k + 1
    kmers = np.ones(num_kmers, np.uint64)
    for offset in range(k):
        kmers = _mix_hashes(kmers + word_hashes[offset : offset + num_kmers])
    sort_indices = kmers.argsort(kind="stable")
    sorted_kmers = kmers[sort_indices]
    kmers[sort_indices] += (
        np.arange(num_kmers) - sorted_kmers.searchsorted(sorted_kmers)
    ).astype(np.uint64)
    return _mix_hashes(kmers)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    # Constants from the SplitMix64 finaliser.
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
