"""Tests for running corpus jobs from the command line."""

from bankloom.llm import jobs
from bankloom.llm.__main__ import main
from tests.comparing import assert_rows_equal


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["format_chats", "--data", sample_dir, "--output", f"{tmp_path}/chats"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/chats"), jobs.format_chats(spark, sample_dir)
    )
