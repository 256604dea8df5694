"""Tests that recurring template lines are removed and prose is preserved, using synthetic pages."""

import itertools
import random

import pytest

from bankloom.llm import jobs
from bankloom.llm.line_templates import drop_template_lines
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, documents, make_prose, words
from tests.made_up import create_df

NAMES = ["Ana", "Bo", "Cy", "Di", "Ed"]
TOPICS = ["Recipes", "Travel", "Music", "Cars", "Art"]
FOOTER = "All rights reserved."
MORE_FREQUENT_LINES = [
    "We use cookies to track every visit",
    "We use tools that make life better",
] * 2


def make_cookie_notices(count: int) -> list[str]:
    names = itertools.islice(itertools.product("abcdefghij", repeat=4), count)
    return [f"We use cookies to make {''.join(name)} better" for name in names]


def brute_force_recurring_lines(texts: list[str]) -> set[tuple[int, int]]:
    """Return the (document, line) indexes to drop, assuming distinct texts and digit-free lines."""
    lines = {
        (n, line_index): line.split()
        for n, text in enumerate(texts)
        for line_index, line in enumerate(text.split("\n"))
        if not line.isdigit()
    }

    def is_similar(left: list[str], right: list[str]) -> bool:
        in_same_leaf = len(left) == len(right) and left[:2] == right[:2]
        return (
            in_same_leaf
            and 2 * sum(a != b for a, b in zip(left, right)) <= len(left) - 2
        )

    groups = [
        [key for key in lines if is_similar(lines[key], line)]
        for line in lines.values()
    ]
    return {key for group in groups if len({n for n, _ in group}) >= 3 for key in group}


def test_learns_variable_fields_and_drops_matching_lines(spark):
    texts = [
        f"Posted by {name} in {topic} on {3 * n}th May\n{make_prose(n)}\n\n  {FOOTER}\t"
        for n, (name, topic) in enumerate(zip(NAMES, TOPICS))
    ]
    stripped = drop_template_lines(documents(spark, texts)).collect()
    assert {row.doc_id: row.text for row in stripped} == {
        n: f"{make_prose(n)}\n" for n in range(5)
    }
    for row in stripped:
        assert (row.n_lines, row.n_dropped) == (4, 2)
        assert_rows_equal(
            row.dropped, [(0, "Posted by <*> in <*> on <*> May", 5), (3, FOOTER, 5)]
        )


def test_separates_multiple_templates_from_prose_in_same_leaf(spark):
    cookies = [f"We use cookies to make {topic} better" for topic in TOPICS]
    sponsors = [f"We use money from {name} and friends" for name in NAMES]
    unrelated = [" ".join(["We", "use", *words(n, 5)]) for n in range(40)]
    stripped = drop_template_lines(
        documents(spark, cookies + sponsors + unrelated)
    ).collect()
    assert sorted(row.text for row in stripped if row.text) == sorted(unrelated)
    assert {line.template for row in stripped for line in row.dropped} == {
        "We use cookies to make <*> better",
        "We use money from <*> and friends",
    }


def test_finds_template_despite_more_frequent_lines_sharing_its_tokens(spark):
    texts = [f"{line}\n{n}" for n, line in enumerate(MORE_FREQUENT_LINES)]
    stripped = drop_template_lines(
        documents(spark, texts + make_cookie_notices(10_000))
    ).collect()
    assert {row.text for row in stripped} == {"", *texts}
    template_counts = {
        (line.template, line.documents) for row in stripped for line in row.dropped
    }
    assert template_counts == {("We use cookies to make <*> better", 10_000)}


def test_dropped_lines_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        f"{line}\n{n}"
        for n, line in enumerate(MORE_FREQUENT_LINES + make_cookie_notices(30))
    ]
    for first_word in ["We"] * 120 + words(1, 120):
        tokens, lines = rng.choices("abcdefghijklmn", k=rng.randint(5, 8)), []
        for _ in range(rng.randint(1, 4)):
            lines.append(" ".join([first_word, "use", *tokens]))
            tokens = [
                rng.choice([token, rng.choice("abcdefghijklmn")]) for token in tokens
            ]
        texts.append("\n".join(lines))
    dropped = (
        drop_template_lines(documents(spark, texts))
        .select("doc_id", "dropped")
        .collect()
    )
    actual = {(row.doc_id, line.line) for row in dropped for line in row.dropped}
    assert actual == brute_force_recurring_lines(texts)


def test_line_frequency_counts_only_distinct_texts(spark):
    duplicates = [f"{make_prose(1)}\n{make_prose(2)}"] * 9
    below_threshold = [f"{FOOTER}\n" * 9 + make_prose(3), f"{FOOTER}\n{make_prose(4)}"]
    exempt = [
        f"The end\n{n} {n} {n}\n- - -\na{n} b{n} c{n}\n{make_prose(10 + n)}"
        for n in range(5)
    ]
    df = documents(spark, duplicates + below_threshold + exempt)
    assert_rows_equal(drop_template_lines(df).select(df.columns), df)


def test_higher_threshold_applies_to_short_lines_but_not_long_unspaced_lines(spark):
    unspaced = "本网站的所有内容均受版权保护未经书面许可不得转载或者复制"
    dropped_counts = {
        "Advertisement": 20,
        "Read more": 20,
        "版权2024": 20,
        unspaced: 3,
        f"{unspaced}1": 3,
    }
    retained_counts = {"The end": 19, unspaced[1:]: 2}
    lines = [
        line
        for line, count in (dropped_counts | retained_counts).items()
        for _ in range(count)
    ]
    texts = [f"{line}\n{n}" for n, line in enumerate(lines)]
    expected = [
        (texts[n] if line in retained_counts else str(n),)
        for n, line in enumerate(lines)
    ]
    assert_rows_equal(
        drop_template_lines(documents(spark, texts)).select("text"), expected
    )


def test_compares_long_lines_without_truncation(spark):
    notice = words(1, 30_000)
    variants = [" ".join([*notice[:-1], name]) for name in NAMES]
    same_prefix = [" ".join(notice[:9000] + words(10 + n, 21_000)) for n in range(3)]
    stripped_df = drop_template_lines(documents(spark, variants + same_prefix))
    assert_rows_equal(
        stripped_df.select("text"), [("",)] * 5 + [(text,) for text in same_prefix]
    )


def test_allows_up_to_half_of_tokens_to_vary_at_any_length(spark):
    def make_notice(length: int, positions: list[int] | range, name: str) -> str:
        return " ".join(
            name if i in positions else w for i, w in enumerate(words(1, length))
        )

    similar = [(240, range(5, 239, 18)), (20, range(2, 20, 2)), (500, range(2, 500, 2))]
    dissimilar = [(length, [3, *range(2, length, 2)]) for length in (22, 502)]
    texts = [
        make_notice(*spec, name)
        for spec in similar + dissimilar
        for name in NAMES + TOPICS
    ]
    stripped = drop_template_lines(documents(spark, texts)).collect()
    assert {row.text for row in stripped} == {"", *texts[30:]}
    templates = {line.template for row in stripped for line in row.dropped}
    assert templates == {make_notice(*spec, "<*>") for spec in similar}


@pytest.mark.usefixtures("no_broadcast")
def test_keep_first_retains_shared_line_only_in_first_document(spark):
    texts = [f"{FOOTER}\n{make_prose(n, 30)}" for n in range(1500)] + [
        f"{FOOTER}\n" * 20_000
    ]
    stripped_df = drop_template_lines(documents(spark, texts), keep_first=True)
    expected = [(0, 0), *((n, 1) for n in range(1, 1500)), (1500, 20_000)]
    assert_rows_equal(stripped_df.select("doc_id", "n_dropped"), expected)


def test_handles_nulls_duplicates_colliding_columns_and_empty_input(spark):
    null_id_row = (None, f"{FOOTER}\none", None)
    docs = [
        null_id_row,
        null_id_row,
        (7, f"two\n{FOOTER}"),
        (7, f"three\r\n{FOOTER}\r"),
        (8, None),
        (9, ""),
    ]
    docs = made_up.with_colliding_columns(
        create_df(spark, DOCUMENTS_SCHEMA, docs), "n_lines", "dropped", "line"
    )
    stripped_df = drop_template_lines(docs)
    assert made_up.preserves_colliding_columns(stripped_df)
    expected = [(None, "one", 2)] * 2 + [
        (7, "two", 2),
        (7, "three\r", 2),
        (8, None, 0),
        (9, "", 0),
    ]
    assert_rows_equal(stripped_df.select("doc_id", "text", "n_lines"), expected)
    assert drop_template_lines(docs.limit(0)).isEmpty()


def test_removes_all_recurring_lines_from_sample(spark, sample_dir):
    recurring = r"""SELECT line FROM (SELECT text, unnest(string_split(text, chr(10))) AS line
        FROM documents) GROUP BY line HAVING count(DISTINCT text) >=
        CASE WHEN line ~ '\S+ \S+ \S.*' THEN 3 WHEN line ~ '.*\pL.*' THEN 20 END"""
    recurring = {line for (line,) in made_up.query_corpus(recurring, sample_dir)}
    stripped = jobs.strip_boilerplate(spark, sample_dir).collect()
    assert recurring and not recurring & {
        line for row in stripped for line in row.text.split("\n")
    }
    assert sum(row.n_dropped for row in stripped) < 0.15 * sum(
        row.n_lines for row in stripped
    )
