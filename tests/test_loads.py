"""Tests for the rules, reruns and failures of the layered and typed loads, on synthetic data."""

import logging

import pytest
from bankloom.jobs.inputs import JobInputs
from bankloom.plans import delivery, trusted
from tests import made_up
from tests.made_up import complaint


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("small"),
        source_files=made_up.make_small_delivery(),
        employer_denylist=[{"employer_name": "Ipê Tractors"}],
    )


def test_short_id_matches_bank_only_when_padded(spark, empty_dir):
    empty_inputs = JobInputs(spark, empty_dir)
    raw_banks_df = made_up.table(spark, "banks", [{"cnpj": "123"}])
    banks_df = trusted.clean_banks(raw_banks_df, empty_inputs.official_names())
    raw_complaints_df = made_up.table(spark, "complaints", [complaint(cnpj_if="123")])
    for pad_ids, expected_total in [(True, 1.0), (False, None)]:
        complaints_df = trusted.clean_complaints(raw_complaints_df, pad_ids=pad_ids)
        summary_df = delivery.build_bank_summary(
            banks_df, empty_inputs.trusted_employers(), complaints_df
        )
        assert summary_df.first().total_reclamacoes == expected_total
