"""Test near-duplicate clustering against brute-force pairwise alignment on synthetic texts."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bankloom.llm import alignment, near_duplicates, tiles
from bankloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from bankloom.llm.order_minhash import OrderMinHash, hash_labelled_kmers, hash_words
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, documents, make_prose, words
from tests.made_up import create_df

TEXT_STRATEGY = st.text("abc", max_size=30)


def edit_distance(left, right) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def apply_random_edits(text: list[str], num_edits: int, seed: int) -> list[str]:
    rng, text = random.Random(seed), list(text)
    for edit in range(num_edits):
        position = rng.randrange(len(text))
        added, removed = rng.choice([(1, 1), (1, 0), (0, 1)])
        text[position : position + removed] = [f"new{seed}x{edit}"] * added
    return text


def brute_force_clusters(texts: list[list[str]]) -> list[tuple[int, int]]:
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(texts), 2):
        if alignment.is_within_edit_distance(a, b, max(len(a), len(b)) // 5):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return list(enumerate(cluster_ids))


def sketch_similarity(left: list[str], right: list[str]) -> float:
    sketcher = OrderMinHash(entries=2000)
    return np.equal(
        *(sketcher.sketch(hash_words(" ".join(text))) for text in (left, right))
    ).mean()


@pytest.fixture
def work(monkeypatch):
    """Record the number of pairs aligned with pivots and the number of rows sent to tiles."""
    counts = []
    original_align = near_duplicates._aligned
    original_tile = near_duplicates._links_in_rooms

    def count_and_align(pairs_df, *args):
        counts.append(pairs_df.count())
        return original_align(pairs_df, *args)

    def count_and_tile(buckets_df, *args):
        counts.append(buckets_df.selectExpr("coalesce(sum(blocks), 0)").first()[0])
        return original_tile(buckets_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", count_and_align)
    monkeypatch.setattr(near_duplicates, "_links_in_rooms", count_and_tile)
    return counts


def test_tile_shared_word_counts_are_exact(monkeypatch):
    monkeypatch.setattr(tiles, "_COLUMNS", 4)
    texts = [words(seed, 10 + seed) for seed in range(60)]
    shared_counts = tiles._count_shared_words(
        [hash_words(" ".join(text)) for text in texts]
    )
    expected = [[(Counter(a) & Counter(b)).total() for b in texts] for a in texts]
    assert np.array_equal(shared_counts, np.triu(expected, 1))


@settings(max_examples=600, deadline=None)
@given(TEXT_STRATEGY, TEXT_STRATEGY, st.integers(0, 20), st.integers(1, 9))
def test_banded_edit_distance_is_exact_within_band(left, right, band, strip_rows):
    exact = edit_distance(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "STRIP_ROWS", strip_rows)
        actual = alignment.banded_edit_distance(left, right, band)
        assert actual == exact if exact <= band else actual >= exact
        assert alignment.is_within_edit_distance(left, right, band) == (exact <= band)


def test_sketch_is_sensitive_to_overlap_order_and_repetition():
    first, second, third = (words(seed, 500) for seed in range(3))
    assert sketch_similarity(first + second, second + third) == pytest.approx(
        1 / 9, abs=0.03
    )
    assert sketch_similarity(first + second, second + first) == pytest.approx(
        1 / 2, abs=0.05
    )
    assert sketch_similarity(first, first + first) == pytest.approx(1 / 4, abs=0.04)
    assert len(set(hash_labelled_kmers(hash_words("la " * 50), 5))) == 46


def test_clustering_is_transitive_and_order_sensitive(spark):
    base_texts = [
        words(seed, length) for seed, length in enumerate([40, 100, 100, 300, 1500])
    ]
    texts = [
        apply_random_edits(base, len(base) * n // 100, n)
        for base in base_texts
        for n in (0, 2, 5, 8, 45)
    ]
    chain = [words(9, 250)[start : start + 150] for start in range(0, 100, 10)]
    texts += [*chain, base_texts[3][150:] + base_texts[3][:150]]
    clusters_df = cluster_near_duplicates(
        documents(spark, [" ".join(text) for text in texts])
    )
    expected = brute_force_clusters(texts)
    assert len({cluster_id for _, cluster_id in expected}) == 12
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), expected)


@pytest.mark.parametrize("crowded_blocks", [99, 1], ids=["tiled", "filed anew"])
def test_finds_all_matches_when_all_texts_share_one_bucket(
    spark, monkeypatch, work, crowded_blocks
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    monkeypatch.setattr(near_duplicates, "CROWDED_BLOCKS", crowded_blocks)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 10)

    class ConstantSketcher(OrderMinHash):
        def sketch(self, hashes):
            return np.zeros(1, np.int64)

    rng, texts = random.Random(3), []
    for length in (1, 2, 4, 5, 9, 15, 30, 31, 32, 33, 39, 60, 64, 70, 130):
        base = rng.choices("abcdefgh", k=length)
        texts += [
            base,
            base + ["z"] * (length // 4),
            apply_random_edits(base, length // 5, length),
        ]
        texts += [
            rng.sample(base, length),
            apply_random_edits(base + base, length // 2, length),
        ]
    df = documents(spark, [" ".join(text) + "." * n for n, text in enumerate(texts)])
    clusters_df = cluster_near_duplicates(df, sketcher=ConstantSketcher())
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"), brute_force_clusters(texts)
    )
    assert all(work) and len(work) == (3 if crowded_blocks == 1 else 2)


@pytest.mark.usefixtures("no_broadcast")
def test_comparisons_stay_bounded_for_large_clusters_and_shared_passage(
    spark, monkeypatch, work
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    passage = words(1, 60)
    variants = [apply_random_edits(words(2, 100), 2, seed) for seed in range(600)]
    overlapping = [passage + words(100 + seed, 40) for seed in range(600)]
    texts = (
        variants
        + overlapping
        + [apply_random_edits(overlapping[-1], 2, 0)]
        + [words(3, 100)] * 600
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, [" ".join(text) for text in texts])
    )
    sizes_df = (
        clusters_df.filter("class_size > 1").groupBy("class_id", "class_size").count()
    )
    assert_rows_equal(sizes_df, [(0, 600, 600), (1199, 2, 2), (1201, 600, 600)])
    *aligned_pair_counts, tile_row_count = work
    assert sum(aligned_pair_counts) < 10 * len(variants + overlapping)
    assert tile_row_count < near_duplicates.CROWDED_BLOCKS * len(overlapping)


def test_handles_edge_case_long_and_duplicate_rows_with_colliding_columns(spark):
    long_text = words(1, 60_000)
    retained = [
        (1, None),
        (3, "?!"),
        (4, "..."),
        (5, "Hi there"),
        (7, make_prose(1)),
        (7, make_prose(2)),
    ]
    retained += [(None, make_prose(3)), (8, " ".join(long_text))]
    retained += [(10, " ".join(long_text[:40_000] + words(2, 20_000)))]
    dropped = [
        (2, ""),
        (6, "hi, THERE!"),
        (7, make_prose(1)),
        (None, make_prose(1)),
        (None, make_prose(3)),
    ]
    dropped += [(9, " ".join(apply_random_edits(long_text, 500, 1)))]
    df = made_up.with_colliding_columns(
        create_df(spark, DOCUMENTS_SCHEMA, dropped + retained), "class_id", "component"
    )

    deduplicated_df = drop_near_duplicates(df)
    assert (
        deduplicated_df.columns == df.columns
        and made_up.preserves_colliding_columns(deduplicated_df)
    )
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), retained)
    duplicates_df = cluster_near_duplicates(df).filter("NOT doc_id <=> class_id")
    assert_rows_equal(duplicates_df, [(2, 1, 2), (6, 5, 2), (None, 7, 3), (9, 8, 2)])
    assert cluster_near_duplicates(df.limit(0)).isEmpty()
