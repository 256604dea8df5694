"""Tests that BPE encoding and decoding match the `tokenizers` library. Edge cases are synthetic."""

import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bankloom.llm import bpe, jobs
from bankloom.llm.tokenizer import Tokenizer
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.llm import made_up

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "It's  they'LL ''s 1234 x_y",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ İstanbul STRAẞE e\u0301 \u212b ﬁ",
    "nul\x00 \x1c\x85\xa0\u2028\u200b\ufeff",
    "銀行 한국어 \N{BANK}\N{ZERO WIDTH JOINER} \ua7cb\u0898\u0323 \U000105c0",
    "a" * 100_000,
    "ab" * 200 + "!" * 999,
    made_up.make_prose(1, 30_000, "fr"),
]


@pytest.fixture(scope="module", params=[jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Tokenizer(path), tokenizers.Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(both):
    return bpe.Encoder(both[0])


def round_trip(reference, text):
    ids = reference.encode(text or "", add_special_tokens=False).ids
    return ids, reference.decode(ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text() | st.text(" 'sSΣİ\n1é\u0301aing<|>")))
def test_token_ids_match_reference_for_arbitrary_text(both, encoder, texts):
    expected = [round_trip(both[1], text)[0] for text in texts]
    assert encoder.encode_texts(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None)
@given(words=st.lists(st.text("aingthe!é", min_size=1, max_size=60), min_size=1))
def test_rank_array_and_heap_merges_are_equivalent(encoder, words):
    rank_array_ids = encoder.encode_texts(pa.array(words))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "SHORT_WORD", 0)
        assert encoder.encode_texts(pa.array(words)) == rank_array_ids


def test_round_trip_handles_edge_cases_duplicates_and_colliding_columns(spark, both):
    tokenizer, reference = both
    df = made_up.with_colliding_columns(
        made_up.documents(spark, EDGE_CASE_TEXTS * 2), "token_ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(df, tokenizer), tokenizer)
    assert made_up.preserves_colliding_columns(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
    for row in result_df.collect():
        assert (row.token_ids, row.decoded) == round_trip(reference, row.text)
    assert bpe.decode(bpe.encode(df.limit(0), tokenizer), tokenizer).isEmpty()


def test_decode_skips_null_and_out_of_range_ids(spark, both):
    tokenizer, reference = both
    id_arrays = F.array(F.lit(None), F.lit([70, None, -5, 999_999, 127, 71]), F.array())
    decoded_df = bpe.decode(
        spark.range(1).select(F.explode(id_arrays).alias("token_ids")), tokenizer
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        reference.decode([70, 127, 71]),
        "",
    ]


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE).read_bytes()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Nmt"}})
    )
    with pytest.raises(ValueError, match="Nmt"):
        Tokenizer(tmp_path / "other.json")


def test_sample_digests_match_reference(spark, sample_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
    reference = tokenizers.Tokenizer.from_file(path)
    expected = []
    for doc_id, text in made_up.query_corpus(
        "SELECT doc_id, text FROM documents", sample_dir
    ):
        ids, decoded = round_trip(reference, text)
        digests = [
            hashlib.sha256(value.encode())
            for value in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_rows_equal(jobs.tokenize_documents(spark, sample_dir), expected)
