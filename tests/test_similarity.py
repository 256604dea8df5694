"""Test similarity joins and connected components against brute force on synthetic names."""

import itertools
import random
import string

import numpy as np
import pytest

from bankloom.functions.text import trigrams
from bankloom.operators import graph, similarity
from tests.comparing import assert_rows_equal
from tests.made_up import create_df


@pytest.fixture(params=["depth as measured", "deep and salted"])
def bucket_limits(request, monkeypatch):
    if request.param == "deep and salted":
        plans = {
            band: similarity._CandidatePlan(3 + band % 3, 0, True) for band in range(6)
        }
        monkeypatch.setattr(similarity, "_choose_depths", lambda names: plans)
        monkeypatch.setattr(similarity, "PAIRS_PER_TASK", 20)


def make_misspelt_names(seed: int) -> list[str]:
    """Return non-empty names generated by applying up to three random edits to fixed stems."""
    rng, names = random.Random(seed), set()
    for stem in [
        "A",
        "ABC",
        "AAAAAAA",
        "BANCOIPE",
        "CAIXAMUTUAJACARANDA",
        "CAIXAMUTUAJATOBA",
    ]:
        for _ in range(14):
            name = stem
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(name) + 1)
                inserted = rng.choice(["", "A", "X"])
                num_deleted = rng.randrange(2)
                name = name[:pos] + inserted + name[pos + num_deleted :]
            names.add(name)
    return sorted(names - {""})


def make_text_df(spark, names):
    return create_df(
        spark, "text string", [(name,) for name in [*names, *names[:3], None]]
    )


def jaccard(left: str, right: str) -> float:
    a, b = ({name[i : i + 3] for i in range(len(name) - 2)} for name in (left, right))
    return len(a & b) / max(len(a | b), 1)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for col, b in enumerate(right):
            costs.append(
                min(prev_costs[col] + (a != b), prev_costs[col + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.usefixtures("bucket_limits")
@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_jaccard_self_join_matches_brute_force(spark, threshold):
    names = make_misspelt_names(1)
    pairs = [(a, b, jaccard(a, b)) for a, b in itertools.combinations(names, 2)]
    expected = [pair for pair in pairs if pair[2] >= threshold]
    assert len(expected) > 5
    assert_rows_equal(
        similarity.jaccard_self_join(make_text_df(spark, names), threshold), expected
    )


@pytest.mark.usefixtures("bucket_limits")
def test_edit_distance_join_matches_brute_force(spark):
    left = make_misspelt_names(4)
    right = make_misspelt_names(5)
    pairs = [(a, b, edit_distance(a, b)) for a, b in itertools.product(left, right)]
    result_df = similarity.edit_distance_join(
        make_text_df(spark, left), make_text_df(spark, right), 2
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= 2])


def test_oversized_buckets_increase_index_depth(spark, monkeypatch):
    rng = random.Random(8)
    names = sorted({"".join(rng.choices("ABCDEFG", k=12)) for _ in range(400)})
    names += [name + "A" for name in names[:20]]
    original_choose_depths = similarity._choose_depths
    depths = []

    def spy_choose_depths(entries):
        plans = original_choose_depths(entries)
        depths.extend(plan.depth for plan in plans.values())
        return plans

    monkeypatch.setattr(similarity, "_choose_depths", spy_choose_depths)
    monkeypatch.setattr(similarity, "PAIRS_PER_ENTRY", 0.01)
    result_df = similarity.jaccard_self_join(make_text_df(spark, names), 0.8)
    pairs = [(a, b, jaccard(a, b)) for a, b in itertools.combinations(sorted(names), 2)]
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] >= 0.8])
    assert max(depths) > 1


def test_jaccard_self_join_handles_long_names_near_threshold(spark):
    rng = random.Random(9)

    def random_letters(count):
        return "".join(rng.choices("ABCDEFGHIJKLMNOP", k=count))

    stems = [random_letters(length) for length in (140, 270, 900)]
    names = sorted(
        stem[: len(stem) * prefix_pct // 100]
        + random_letters(len(stem) * suffix_pct // 100)
        for stem in stems
        for prefix_pct in (79, 81, 89, 100)
        for suffix_pct in (0, 10, 24)
    )
    pairs = [(a, b, jaccard(a, b)) for a, b in itertools.combinations(names, 2)]
    expected = [pair for pair in pairs if pair[2] >= 0.8]
    assert min(pair[2] for pair in expected) < 0.805
    assert_rows_equal(
        similarity.jaccard_self_join(make_text_df(spark, names), 0.8), expected
    )


def test_join_cost_scales_linearly_for_unrelated_long_names(spark, monkeypatch):
    rng = random.Random(10)
    costs = []
    original_bucket_sizes = similarity._bucket_sizes

    def spy_bucket_sizes(entries):
        costs.append(
            original_bucket_sizes(entries).selectExpr("sum(pairs + entries)").first()[0]
        )
        return original_bucket_sizes(entries)

    monkeypatch.setattr(similarity, "_bucket_sizes", spy_bucket_sizes)
    names = ["".join(rng.choices(string.ascii_uppercase, k=900)) for _ in range(400)]
    for count in (200, 400):
        assert similarity.jaccard_self_join(
            make_text_df(spark, names[:count]), 0.8
        ).isEmpty()
    assert len(costs) == 2 and costs[1] < 2.1 * costs[0]


@pytest.fixture
def candidates(monkeypatch):
    """Record the number of candidate pairs each join shuffles for exact comparison."""
    counts = []
    original_candidates = similarity._candidates

    def spy_candidates(*args, **kwargs):
        pairs_df = original_candidates(*args, **kwargs)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(similarity, "_candidates", spy_candidates)
    return counts


def test_large_buckets_are_split_without_shuffling_more_entries(
    spark, monkeypatch, candidates
):
    rng = random.Random(12)
    depths = set()
    build_index = similarity._filed

    def spy_build_index(names, depth):
        depths.add(depth)
        return build_index(names, depth)

    stems = [
        "".join(rng.choices("ABCD", k=rng.randrange(9, 30))) for _ in range(20_000)
    ]
    names = sorted({*stems, *(stem + "A" for stem in stems[:500])})
    grams = ["".join(gram) for gram in itertools.product("ABCD", repeat=3)]
    masks = [
        sum(1 << bit for bit, gram in enumerate(grams) if gram in name)
        for name in names
    ]
    masks, expected = np.array(masks, np.uint64), []
    for i, name in enumerate(names):
        scores = np.bitwise_count(masks[:i] & masks[i]) / np.bitwise_count(
            masks[:i] | masks[i]
        )
        expected += [
            (names[j], name, float(scores[j])) for j in np.flatnonzero(scores >= 0.8)
        ]

    monkeypatch.setattr(similarity, "_filed", spy_build_index)
    assert_rows_equal(
        similarity.jaccard_self_join(make_text_df(spark, names), 0.8), expected
    )
    assert depths == {1}
    assert candidates[0] < 10 * len(expected)


def test_dissimilar_long_names_with_shared_syllables_are_pruned_before_shuffle(
    spark, candidates
):
    rng = random.Random(13)
    syllables = [
        consonant + vowel for consonant in "BCDFGJLMNPRSTVXZ" for vowel in "AEIOU"
    ]
    names = ["".join(rng.choices(syllables, k=450)) for _ in range(60)]
    near_duplicate = names[0] + "LTDA"
    result_df = similarity.jaccard_self_join(
        make_text_df(spark, [*names, near_duplicate]), 0.8
    )
    assert_rows_equal(
        result_df, [(names[0], near_duplicate, jaccard(names[0], near_duplicate))]
    )
    assert candidates == [1]


def test_edit_distance_join_finds_all_matches_in_large_buckets_of_short_names(spark):
    rng = random.Random(14)
    left, right = (
        sorted(
            {"".join(rng.choices("ABC", k=rng.randrange(1, 13))) for _ in range(count)}
        )
        for count in (300, 900)
    )
    pairs = [(a, b, edit_distance(a, b)) for a, b in itertools.product(left, right)]
    result_df = similarity.edit_distance_join(
        make_text_df(spark, left), make_text_df(spark, right), 2
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= 2])


def test_trigram_encoding_does_not_copy_long_name_per_trigram(spark):
    name = "".join(
        random.Random(11).choices(string.ascii_uppercase + string.digits, k=200_000)
    )
    num_trigrams = len({name[i : i + 3] for i in range(len(name) - 2)})
    encoded_df = similarity._encode_trigrams_by_frequency(
        make_text_df(spark, [name, "ABCD"]), trigrams("text")
    )
    assert_rows_equal(
        encoded_df.select("text", "size"), [(name, num_trigrams), ("ABCD", 2)]
    )


def test_jaccard_threshold_is_inclusive(spark):
    result_df = similarity.jaccard_self_join(
        make_text_df(spark, ["ABCDEF", "ABCDEFG"]), 0.8
    )
    assert_rows_equal(result_df, [("ABCDEF", "ABCDEFG", 0.8)])


def test_connected_components_handles_chain_star_and_cycle(spark):
    ids = random.Random(6).sample(range(1000), 400)
    chain = ids[:150]
    star = ids[150:380]
    cycle = ids[380:399]
    isolated = ids[399:]
    edges = [*itertools.pairwise(chain), *((star[0], node) for node in star)]
    edges += [*itertools.pairwise([*cycle, cycle[0]]), *itertools.pairwise(cycle[::-1])]
    result_df = graph.connected_components(
        create_df(spark, "node int", [(node,) for node in ids]),
        create_df(spark, "node int, neighbour int", edges),
    )
    assert_rows_equal(
        result_df,
        [
            (node, min(nodes))
            for nodes in (chain, star, cycle, isolated)
            for node in nodes
        ],
    )


def test_link_by_shared_value_avoids_all_pairs_edges(spark):
    df = create_df(
        spark, "id int, name string", [(n, "same") for n in range(100)] + [(7,), (200,)]
    )
    assert_rows_equal(
        graph.link_by_shared_value(df, "id", "name"), [(n, 0) for n in range(1, 100)]
    )
