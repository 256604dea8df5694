"""Test that each pipeline stage removes only the injected bad data, even after executor loss.

All documents are synthetic.
"""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

import corpus_pipeline
from bankloom.llm import jobs
from bankloom.storage.scratch import materialize
from tests.comparing import get_physical_plan
from tests.llm import made_up
from tests.llm.made_up import DOCUMENTS_SCHEMA, make_prose
from tests.made_up import create_df
from tests.test_lost_executors import losing_shuffle_files

BENCHMARK_ITEM = make_prose(500, 24)
FOOTER = "Subscribe to our newsletter today"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    clean = [(n, make_prose(n), "en") for n in range(10)] + [
        (None, make_prose(10), None)
    ]
    low_quality = [(20, None, None), (21, "", "en"), (22, make_prose(22).upper(), "en")]
    with_footer = [(n, f"{make_prose(n)}\n{FOOTER}", "en") for n in (30, 31, 32)]
    duplicates = [
        clean[0],
        (40, make_prose(1), "en"),
        (41, f"Update: {make_prose(2)}", "en"),
    ]
    contaminated = [(50, f"{make_prose(50, 30_000)} {BENCHMARK_ITEM}", "en")]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        clean + low_quality + with_footer + duplicates + contaminated,
    )
    docs_df = made_up.with_colliding_columns(
        docs_df.withColumn("n_chars", F.length("text")), "kept", "n_dropped"
    )
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    )
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return made_up.write_tables(corpus_dir, documents=docs_df, benchmark=benchmark_df)


@pytest.mark.usefixtures("no_broadcast")
def test_each_stage_removes_expected_rows_and_preserves_schema(spark, data_dir):
    docs_df = source_df = jobs.read_corpus_table(spark, data_dir, "documents")
    final_ids = [None, *range(10), 30, 31, 32]
    extra_ids_by_stage = [[0, 40, 41, 50], [0, 40, 41, 50], [50], [], []]
    for (name, stage), extra_ids in zip(
        corpus_pipeline.STAGES, extra_ids_by_stage, strict=True
    ):
        with losing_shuffle_files(spark):
            docs_df = materialize(stage(spark, docs_df, data_dir), name)
        rows = docs_df.collect()
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            final_ids + extra_ids, key=str
        )
        if name == "bpe_encoding":
            assert all(row.n_tokens == len(row.token_ids) > 120 for row in rows)
            continue
        assert (
            docs_df.dtypes == source_df.dtypes
            and made_up.preserves_colliding_columns(docs_df)
        )
        assert all(row.n_chars == len(row.text) and row.kept == "mine" for row in rows)
        if name != "quality_rules":
            assert [row.doc_id for row in rows if FOOTER in row.text] == [30]


def test_every_stage_handles_null_and_empty_texts(spark, data_dir):
    blank_df = jobs.read_corpus_table(spark, data_dir, "documents").where(
        "doc_id IN (20, 21)"
    )
    counts = [
        stage(spark, blank_df, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == [0, 2, 1, 2, 2]


def test_empty_corpus_returns_empty_result(spark, data_dir, tmp_path):
    tables = {
        name: jobs.read_corpus_table(spark, data_dir, name)
        for name in made_up.TABLES[:2]
    }
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    corpus_dir = made_up.write_tables(tmp_path, **empty_tables)
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


@pytest.mark.parametrize(
    "job",
    [jobs.format_chats, jobs.strip_boilerplate, jobs.benchmark_leaks, jobs.filter_urls],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(job(spark, sample_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )
