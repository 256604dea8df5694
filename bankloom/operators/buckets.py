"""Candidate pair generation for the buckets that a similarity join shuffles to one task.

A large bucket is split recursively on the next token its entries could share, as long as that
reduces the number of pairs. Sub-buckets and pruned pairs exist only in memory, one chunk at a time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FINGERPRINT_COLUMNS = tuple(f"fingerprint_{word}" for word in range(4))
WIDE_FINGERPRINT_WORDS = 32
ENTRY_COLUMNS = (
    "bucket",
    "is_right",
    "id",
    "size",
    "slack",
    "rest",
    *FINGERPRINT_COLUMNS,
    "wide_fingerprint",
)
PAIR_SCHEMA = "l_id bigint, r_id bigint"
MAX_SPLITS = 4

# The per-entry cost of a split is about the same as pruning this many pairs.
PAIRS_PER_SPLIT_ENTRY = 12
CHUNK_SIZE = 200_000


class _Buckets(NamedTuple):
    """Bucket layout: from offset `start`, `lefts` left entries, then `rights` right entries."""

    key: np.ndarray
    start: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray

    def take(self, mask: np.ndarray) -> "_Buckets":
        return _Buckets(*(column[mask] for column in self))


def close_pairs(
    batches: Iterator[pa.RecordBatch], once: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of the left/right pairs in each bucket that differ within their `slack`.

    An entry's `rest` holds the tokens in which a match must share its next `MAX_SPLITS` tokens. It
    is empty for all entries of a bucket that must not be split. Likewise, `wide_fingerprint` is
    either empty or `WIDE_FINGERPRINT_WORDS` words long for all entries of a bucket. With `once`,
    only pairs whose right entry is smaller by (`size`, `id`) are kept, which drops mirrored pairs.
    """
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    entries = pa.concat_batches(batches)
    del batches
    ids, size, slack = (
        entries[column].to_numpy() for column in ("id", "size", "slack")
    )
    # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
    words = [entries[word].to_numpy().view(np.uint64) for word in FINGERPRINT_COLUMNS]
    xor_folded = np.bitwise_xor.reduce(words)
    is_wide = entries["wide_fingerprint"].value_lengths().to_numpy() > 0
    wide_words = (
        entries["wide_fingerprint"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, WIDE_FINGERPRINT_WORDS)
    )
    wide_idx = np.cumsum(is_wide) - 1
    for left, right in _iter_candidate_pairs(entries):
        passes_prefilter = (
            np.bitwise_count(xor_folded[left] ^ xor_folded[right])
            <= slack[left] + slack[right]
        )
        left, right = left[passes_prefilter], right[passes_prefilter]
        hamming_distance = sum(
            np.bitwise_count(word[left] ^ word[right]).astype(int) for word in words
        )
        wide_pairs = np.flatnonzero(is_wide[left])
        wide_xor = (
            wide_words[wide_idx[left[wide_pairs]]]
            ^ wide_words[wide_idx[right[wide_pairs]]]
        )
        hamming_distance[wide_pairs] = np.bitwise_count(wide_xor).sum(axis=1)
        # The left name has `size_diff` more unshared trigrams than the right name.
        size_diff = size[left] - size[right]
        max_distance = np.minimum(
            2 * slack[left] - size_diff, 2 * slack[right] + size_diff
        )
        is_candidate = np.maximum(hamming_distance, abs(size_diff)) <= max_distance
        if once:
            is_candidate &= (size_diff > 0) | (
                (size_diff == 0) & (ids[left] > ids[right])
            )
        if is_candidate.any():
            yield pa.record_batch(
                {"l_id": ids[left[is_candidate]], "r_id": ids[right[is_candidate]]}
            )


def _iter_candidate_pairs(
    entries: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the left and right entries that still share a bucket after splitting."""
    is_right = entries["is_right"].to_numpy(zero_copy_only=False)
    offsets = entries["rest"].offsets.to_numpy()
    can_split = np.diff(offsets) > 0
    encoded = entries["rest"].values.dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)

    def split_and_pair(
        buckets: _Buckets, row_idx: np.ndarray, next_token: np.ndarray, splits_left: int
    ) -> Iterator:
        pair_counts = buckets.lefts * buckets.rights
        entry_counts = buckets.lefts + buckets.rights
        should_split = (pair_counts > PAIRS_PER_SPLIT_ENTRY * entry_counts) & (
            splits_left > 0
        )
        should_split &= can_split[row_idx[buckets.start]]
        large_idx = np.flatnonzero(should_split)
        for chunk in _chunk_by_weight(entry_counts[large_idx]):
            selected = large_idx[chunk]
            parent_idx, entry_idx = _expand_ranges(
                buckets.start[selected], entry_counts[selected]
            )
            prefix_lengths = (
                offsets[row_idx[entry_idx] + 1]
                - splits_left
                + 1
                - next_token[entry_idx]
            )
            range_idx, token_idx = _expand_ranges(
                next_token[entry_idx], np.maximum(prefix_lengths, 0)
            )
            sub_row_idx = row_idx[entry_idx][range_idx]
            sub_buckets, order = _group_into_buckets(
                parent_idx[range_idx] * vocab_size + token_ids[token_idx],
                is_right[sub_row_idx],
            )
            # Near-duplicates share their next tokens too, so splitting them would only add pairs.
            sub_pair_counts = np.bincount(
                sub_buckets.key // vocab_size,
                sub_buckets.lefts * sub_buckets.rights,
                len(selected),
            )
            should_split[selected] = reduces_pairs = (
                sub_pair_counts < pair_counts[selected]
            )
            sub_buckets = sub_buckets.take(reduces_pairs[sub_buckets.key // vocab_size])
            yield from split_and_pair(
                sub_buckets, sub_row_idx[order], token_idx[order] + 1, splits_left - 1
            )

        unsplit = buckets.take(~should_split)
        bucket_idx, left = _expand_ranges(unsplit.start, unsplit.lefts)
        right_starts = (unsplit.start + unsplit.lefts)[bucket_idx]
        right_counts = unsplit.rights[bucket_idx]
        for chunk in _chunk_by_weight(right_counts):
            range_idx, right = _expand_ranges(right_starts[chunk], right_counts[chunk])
            yield row_idx[left[chunk]][range_idx], row_idx[right]

    keys = entries["bucket"].dictionary_encode().indices.to_numpy().astype(np.int64)
    buckets, order = _group_into_buckets(keys, is_right)
    yield from split_and_pair(buckets, order, offsets[order], MAX_SPLITS)


def _group_into_buckets(
    keys: np.ndarray, is_right: np.ndarray
) -> tuple[_Buckets, np.ndarray]:
    """Return the buckets with entries on both sides, and the sort order that groups the entries."""
    order = np.argsort(2 * keys + is_right)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    right_counts = np.add.reduceat(is_right[order], starts, dtype=np.int64)
    left_counts = np.diff(starts, append=len(keys)) - right_counts
    return (
        _Buckets(keys[starts], starts, left_counts, right_counts).take(
            left_counts * right_counts > 0
        ),
        order,
    )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays holding each element's range index and position."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )


def _chunk_by_weight(weights: np.ndarray) -> Iterator[slice]:
    """Split items into contiguous slices with a total weight of at most `CHUNK_SIZE` plus one item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(weights) - weights) // CHUNK_SIZE, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], None])
