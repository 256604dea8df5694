"""Executor-side near-duplicate detection on bounded inputs: a tile of texts or a set of edges."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from bankloom.llm.alignment import is_within_edit_distance
from bankloom.llm.order_minhash import hash_labelled_kmers

EDGE_SCHEMA = "node bigint, neighbour bigint"
EPSILON = 1e-9

# Words found in more than this many of a tile's texts are counted by matrix multiplication,
# `_COLUMNS` words at a time.
_COMMON_WORD_TEXT_THRESHOLD = 24
_COLUMNS = 1024


def is_similar(packed: bytes, other_packed: bytes, threshold: float) -> bool:
    """Return whether two texts, given as packed word hashes, meet the edit similarity threshold."""
    left, right = (
        np.frombuffer(buffer, np.uint32) for buffer in (packed, other_packed)
    )
    max_length = max(len(left), len(right))
    max_edits = math.floor(max_length * (1 - threshold) + EPSILON)
    if max_length - np.isin(left, right, kind="sort").sum() > max_edits:
        return False
    return is_within_edit_distance(left.tolist(), right.tolist(), max_edits)


def link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges connecting the `component`s in a tile that have similar `words`.

    A tile holds either one `block` of texts, or two blocks to compare with each other. A pair is
    aligned only if it shares enough words and is not already connected. Pairs with the largest
    overlap margin are checked first.
    """
    texts = [np.frombuffer(packed, np.uint32) for packed in tile["words"].to_pylist()]
    components = tile["component"].to_numpy()
    blocks = tile["block"].to_numpy()
    lengths = np.array([len(text) for text in texts], np.int32)
    max_edits = np.floor(lengths * (1 - threshold) + EPSILON).astype(np.int32)

    margin = _count_shared_words(texts) - np.maximum.outer(
        lengths - max_edits, lengths - max_edits
    )
    is_candidate = (margin >= 0) & np.not_equal.outer(components, components)
    if blocks.min() < blocks.max():
        is_candidate &= np.not_equal.outer(blocks, blocks)
    candidates = np.argwhere(is_candidate)[
        np.argsort(-margin[is_candidate], kind="stable")
    ]

    union_find = _UnionFind()
    component_ids = components.tolist()
    for i, j in candidates:
        if union_find.root(component_ids[i]) != union_find.root(component_ids[j]):
            edit_limit = int(max(max_edits[i], max_edits[j]))
            if is_within_edit_distance(
                texts[i].tolist(), texts[j].tolist(), edit_limit
            ):
                union_find.join(component_ids[i], component_ids[j])
    return pa.Table.from_batches([union_find.as_links()])


def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges so each node points to the smallest node in its component."""
    union_find = _UnionFind()
    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["neighbour"].to_pylist()):
            union_find.join(*edge)
    yield union_find.as_links()


class _UnionFind:
    """Disjoint sets of nodes, each rooted at its smallest node."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = grandparent = self.parents.get(parent, parent)
            node = grandparent
        return node

    def join(self, one: int, other: int) -> None:
        min_root, max_root = sorted((self.root(one), self.root(other)))
        if min_root != max_root:
            self.parents[max_root] = min_root

    def as_links(self) -> pa.RecordBatch:
        nodes = list(self.parents)
        columns = [
            pa.array(values, pa.int64())
            for values in (nodes, list(map(self.root, nodes)))
        ]
        return pa.record_batch(columns, ["node", "neighbour"])


def _count_shared_words(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Return an upper-triangular matrix of shared word counts per text pair, including repeats."""
    words = np.concatenate([hash_labelled_kmers(text, 1) for text in texts])
    order = words.argsort(kind="stable")
    words = words[order]
    text_ids = np.repeat(range(len(texts)), list(map(len, texts)))[order]
    _, word_counts = np.unique(words, return_counts=True)
    is_common = np.repeat(word_counts > _COMMON_WORD_TEXT_THRESHOLD, word_counts)
    shared_counts = np.zeros((len(texts), len(texts)), np.int32)

    # Occurrences of a word are adjacent after sorting, so rare words only match at small offsets.
    positions = np.flatnonzero(~is_common)
    for offset in range(1, _COMMON_WORD_TEXT_THRESHOLD):
        positions = positions[positions + offset < len(words)]
        positions = positions[words[positions] == words[positions + offset]]
        if not len(positions):
            break
        np.add.at(shared_counts, (text_ids[positions], text_ids[positions + offset]), 1)

    common_words, columns = np.unique(words[is_common], return_inverse=True)
    text_ids = text_ids[is_common]
    for start in range(0, len(common_words), _COLUMNS):
        chunk = slice(*columns.searchsorted([start, start + _COLUMNS]))
        has_word = np.zeros(
            (len(texts), min(_COLUMNS, len(common_words) - start)), np.float32
        )
        has_word[text_ids[chunk], columns[chunk] - start] = 1
        shared_counts += np.triu(has_word @ has_word.T, 1).astype(np.int32)
    return shared_counts
