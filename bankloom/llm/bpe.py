"""Shuffle-free byte-pair encoding (BPE) and decoding of full texts with a given tokenizer.

A word is stored as two contiguous arrays: its symbols, and the merge rank of each adjacent pair.
A linear scan of a short array for its minimum is faster than maintaining an ordered structure, and
the distinct words of equal length in a batch are vectorized as the rows of a matrix.
The tokenizer is serialized with the tasks; its size depends on its file, not on the corpus.
"""

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.rows import sanitize_text
from bankloom.llm.tasks import limit_batch_bytes
from bankloom.llm.tokenizer import ADDED_TOKEN_MARKER, Tokenizer

# Above this many bytes, a heap is faster than rescanning a word's ranks. Both give the same ids.
SHORT_WORD = 256

_NO_MERGE = 2**32 - 1
_NO_PART = -1


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, matching the output of the `tokenizers` library.

    No special tokens, truncation or padding are applied. Null and empty texts produce no tokens.
    Ties between merges are broken leftmost first. Duplicate rows are encoded identically, and an
    empty input returns an empty DataFrame.
    """
    limit_batch_bytes(documents.sparkSession)

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Encoder(tokenizer).encode_texts, batches)

    return documents.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD. Tokenizer normalization, such as lowercasing, is not reversed.
    """
    limit_batch_bytes(encoded_df.sparkSession)
    token_bytes, separator = tokenizer.spellings()
    vocab = pa.array([*token_bytes, None], pa.binary())
    in_vocab = vocab.is_valid().to_numpy(zero_copy_only=False)

    @F.arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        ids = (
            pc.list_flatten(id_lists).fill_null(-1).to_numpy().clip(-1, len(vocab) - 1)
        )
        is_known = in_vocab[ids]
        end_offsets = pc.list_value_length(id_lists).fill_null(0).to_numpy().cumsum()
        offsets = np.append(0, is_known.cumsum())[np.append(0, end_offsets)].astype(
            np.int32
        )
        token_lists = pa.ListArray.from_arrays(offsets, vocab.take(ids[is_known]))
        return pc.binary_join(token_lists, separator)

    return encoded_df.withColumn(
        "decoded", F.make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


class Encoder:
    """Executor-side BPE encoder that converts Arrow arrays of texts to arrays of token id lists."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self._pairs = pd.Index([left << 32 | right for left, right in tokenizer.merges])

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self.tokenizer.drops_spaces:
            return self._encode_uncut(texts)
        return _encode_distinct_pieces(pc.split_pattern(texts, " "), self._encode_uncut)

    def _encode_uncut(self, texts: pa.Array) -> pa.ListArray:
        words = self.tokenizer.words(texts.to_numpy(zero_copy_only=False))
        return _encode_distinct_pieces(
            pa.array(words, pa.list_(pa.binary())), self._encode_words
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        is_short = (lengths <= SHORT_WORD) & ~np.asarray(
            pc.starts_with(words, ADDED_TOKEN_MARKER)
        )
        fallback_indices = np.flatnonzero(~is_short)
        fallback_ids = [
            self._encode_other(word)
            for word in words.take(fallback_indices).to_pylist()
        ]
        word_indices = [fallback_indices]
        ids = [pa.array(fallback_ids, pa.list_(pa.int32()))]

        # Each merge shortens a word by one symbol, so it is batched with the next shorter words.
        pending = []
        for length in range(lengths[is_short].max(initial=0), 0, -1):
            if len(new_indices := np.flatnonzero(is_short & (lengths == length))):
                symbols = self._unmerged(
                    words.take(new_indices).buffers()[2], len(new_indices), length
                )
                pending.append(
                    (new_indices, symbols, self._ranks(symbols[:, :-1], symbols[:, 1:]))
                )
            if pending:
                indices, symbols, ranks = map(np.concatenate, zip(*pending))
                best_pos = ranks.argmin(axis=1)
                can_merge = ranks[np.arange(len(indices)), best_pos] != _NO_MERGE
                finished_ids = symbols[~can_merge, 1:-1].ravel()
                word_indices.append(indices[~can_merge])
                ids.append(
                    pa.FixedSizeListArray.from_arrays(finished_ids, length).cast(
                        ids[0].type
                    )
                )
                merged = self._merge_at(
                    symbols[can_merge], ranks[can_merge], best_pos[can_merge]
                )
                pending = [(indices[can_merge], *merged)] if can_merge.any() else []
        return pa.concat_arrays(ids).take(np.concatenate(word_indices).argsort())

    def _unmerged(
        self, buffer: pa.Buffer | bytes, count: int, length: int
    ) -> np.ndarray:
        """Build a byte id matrix from equal-length words, padding each row's ends with `_NO_PART`."""
        word_bytes = np.frombuffer(buffer, np.uint8, count * length).reshape(
            count, length
        )
        symbols = np.full((count, length + 2), _NO_PART, np.int32)
        symbols[:, 1:-1] = self.tokenizer.byte_ids[word_bytes]
        symbols[:, -2] = self.tokenizer.last_byte_ids[word_bytes[:, -1]]
        return symbols

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # `get_indexer` returns -1 for a missing pair, which becomes `_NO_MERGE` when cast to uint32.
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_at(
        self, symbols: np.ndarray, ranks: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at index `at` in each row and recompute the ranks of the adjacent pairs."""
        rows = np.arange(len(at))
        is_before = np.arange(ranks.shape[1]) < at[:, None]
        merged_ids = self.tokenizer.merged[ranks[rows, at]]
        symbols = np.where(is_before, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
        symbols[rows, at] = merged_ids
        ranks[rows, at - 1] = self._ranks(symbols[rows, at - 1], merged_ids)
        ranks[rows, at] = self._ranks(merged_ids, symbols[rows, at + 1])
        return symbols, ranks

    def _encode_other(self, word: bytes) -> list[int]:
        """Look up an added token, or encode a long word with a min-heap in O(n log n) time."""
        if word.startswith(ADDED_TOKEN_MARKER):
            return [
                self.tokenizer.added[word.removeprefix(ADDED_TOKEN_MARKER).decode()]
            ]
        symbols = self._unmerged(word, 1, len(word))[0].tolist()
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_merge_candidate(at: int) -> tuple[int, int]:
            return (
                self.tokenizer.merges.get(
                    (symbols[at], symbols[next_pos[at]]), _NO_MERGE
                ),
                at,
            )

        heap = sorted(map(get_merge_candidate, range(len(word))))
        while (candidate := heapq.heappop(heap))[0] != _NO_MERGE:
            rank, at = candidate
            if get_merge_candidate(at) == candidate:
                removed_pos = next_pos[at]
                symbols[at], symbols[removed_pos] = (
                    int(self.tokenizer.merged[rank]),
                    _NO_PART,
                )
                next_pos[at], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    at,
                )
                heapq.heappush(heap, get_merge_candidate(prev_pos[at]))
                heapq.heappush(heap, get_merge_candidate(at))
        return [symbol for symbol in symbols if symbol != _NO_PART]


def _encode_distinct_pieces(
    pieces: pa.ListArray, encode_fn: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct piece once, then concatenate the token ids for each list of pieces."""
    dictionary_array = pieces.flatten().dictionary_encode()
    ids = encode_fn(dictionary_array.dictionary).take(dictionary_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)
