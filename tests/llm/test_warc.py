"""Test writing and reading WARC archives. Pages are synthetic and any corruption is intentional."""

import io
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from bankloom.llm import jobs, sql, warc
from bankloom.llm.warc import frames, records
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.made_up import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_page(page_id: int) -> tuple:
    return (
        page_id,
        f"https://example.org/{page_id}",
        f"<html><p>{made_up.make_prose(page_id)}</p></html>",
    )


def record(page_id: int = 1) -> bytes:
    """Build a WARC record as a third-party tool might write it, with a folded header field."""
    body = make_page(page_id)[2].encode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{page_id}>\r\n"
        "WARC-Date: 2024-05-01T10:00:00Z\r\nWARC-Target-URI: https://example.org/\r\n"
        f"Note: one\r\n\ttwo\r\nContent-Length: {len(body)}\r\n\r\n"
    )
    return header.encode() + body + b"\r\n\r\n"


@pytest.fixture(scope="module")
def dictionary():
    return zstandard.train_dictionary(4096, [record(n) for n in range(200)])


def archive(dictionary, contents, compress_dictionary=False) -> list[bytes]:
    dict_bytes = dictionary.as_bytes()
    dict_bytes = zstandard.compress(dict_bytes) if compress_dictionary else dict_bytes
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    return [dict_frame, *map(compressor.compress, contents)]


def decoded(*raw_frames: bytes, max_bytes: int = 1 << 20) -> list:
    decoded_frames = frames.read_frames(io.BytesIO(b"".join(raw_frames)), max_bytes)
    return [frame.error or frame.content for frame in decoded_frames]


@pytest.mark.parametrize("compress_dictionary", [False, True])
def test_decodes_frames_with_leading_dictionary(dictionary, compress_dictionary):
    dict_frame, first, second = archive(
        dictionary, [record(1), record(2)], compress_dictionary
    )
    extension_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    assert decoded(dict_frame, first, extension_frame, second) == [record(1), record(2)]
    assert "Dictionary mismatch" in decoded(first)[0]
    assert decoded(zstandard.compress(record())) == [record()] and decoded() == []


def test_corrupt_frames_are_reported_and_skipped_where_possible(dictionary):
    dict_frame, first, oversized, last = archive(
        dictionary, [record(1), bytes(50 << 20), record(2)]
    )
    corrupted = first[:-1] + bytes([first[-1] ^ 1])
    checksum_error, size_error, content = decoded(
        dict_frame, corrupted, oversized, last
    )
    assert (
        "checksum" in checksum_error
        and "more than" in size_error
        and content == record(2)
    )
    for length in range(1, len(last)):
        first_content, truncation_error = decoded(dict_frame, first, last[:length])
        assert first_content == record(1) and isinstance(truncation_error, str)


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (b"", "version"),
        (record().replace(b"WARC/1.0", b"WARC/9"), "version"),
        (record().replace(b"WARC-Date", b"Date"), "warc-date is missing"),
        (record().replace(b"WARC-Target", b"Target"), "warc-target-uri is missing"),
        (record().replace(b"2024-05", b"May"), "warc-date is malformed"),
        (record().replace(b"Length: ", b"Length: -"), "content-length is malformed"),
        (record().replace(b"Length: ", b"Length: 1"), "does not end there"),
        (record().replace(b"Note:", b"Content-Length:"), "twice"),
        (record().replace(b"Note:", b"Note"), "named field"),
        (record().replace(b"Note: ", b"WARC-Block-Digest: sha1:"), "does not match"),
        (record()[:-2], "does not end there"),
        (record() * 2, "does not end there"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_parse_rejects_invalid_record(content, problem):
    with pytest.raises(records.InvalidRecordError, match=problem):
        records.parse(content)


def test_invalid_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path, dictionary
):
    raw_frames = archive(dictionary, [record(1)[:-1], record(2)])
    (tmp_path / "crawl.warc.zst").write_bytes(b"".join(raw_frames))
    with pytest.raises(
        Exception, match=f"at byte {len(raw_frames[0])}: content-length"
    ):
        warc.read_archives(spark, str(tmp_path)).collect()
    invalid_row, valid_row = warc.read_archives(
        spark, str(tmp_path), strict=False
    ).collect()
    assert invalid_row.error and invalid_row.payload is None
    assert (valid_row.payload, valid_row.fields["note"]) == (
        make_page(2)[2].encode(),
        "one two",
    )
    assert (valid_row.offset, valid_row.frame_bytes) == (
        len(raw_frames[0] + raw_frames[1]),
        len(raw_frames[2]),
    )


def test_round_trip_across_multiple_files_with_special_characters_in_path(
    spark, tmp_path
):
    pages = [make_page(n) for n in range(400)]
    output_dir = tmp_path / "páginas 100%"
    pages_df = create_df(spark, PAGES_SCHEMA, pages).repartition(2)
    files = warc.write_archives(pages_df, str(output_dir), file_bytes=60_000).collect()
    assert len(files) > 2 and sum(file.records for file in files) == len(pages)
    magic_numbers = [file.read_bytes()[:4] for file in output_dir.iterdir()]
    assert (
        len(magic_numbers) == len(files)
        and struct.pack("<I", frames.DICTIONARY_MAGIC) in magic_numbers
    )

    (output_dir / "_lost_attempt.warc.zst.open").write_bytes(b"half a file")
    result_df = warc.read_archives(spark, str(output_dir)).select(
        "url", F.col("payload").cast("string")
    )
    assert_rows_equal(result_df, [page[1:] for page in pages])
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(output_dir))


@pytest.mark.usefixtures("no_broadcast")
def test_revisits_and_edge_case_pages_match_sql(spark, tmp_path):
    duplicates = [(n, f"https://example.org/{n}", "é" * 500) for n in range(100, 700)]
    small_pages = [(1, None, "x" * 999), (2, "", "x" * 999)]
    small_pages += [(3, "a b\r\nWARC-Type: x", None), (4, "é", "")]
    edge_cases = [
        (5, None, "\r\n\r\nWARC/1.1" * 300_000),
        (None, None, "é" * 500),
        duplicates[0],
        duplicates[-1],
    ]
    pages_df = made_up.with_colliding_columns(
        create_df(spark, PAGES_SCHEMA, duplicates + small_pages + edge_cases),
        "payload",
        "digest",
    )
    data_dir = made_up.write_tables(tmp_path, pages=pages_df)
    archived_df = jobs.archive_pages(spark, data_dir, f"{tmp_path}/archives")
    assert_rows_equal(
        archived_df, made_up.query_corpus(sql.ARCHIVED_PAGES_SQL, data_dir)
    )
    revisits_df = warc.read_archives(spark, f"{tmp_path}/archives").filter(
        "record_type = 'revisit'"
    )
    assert_rows_equal(revisits_df.groupBy(F.length("payload")).count(), [(0, 601)])


def test_empty_input_produces_no_records(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, pages=create_df(spark, PAGES_SCHEMA, []))
    assert jobs.archive_pages(spark, data_dir).isEmpty()


def test_sample_data_matches_sql(spark, sample_dir):
    expected = made_up.query_corpus(sql.ARCHIVED_PAGES_SQL, sample_dir)
    assert_rows_equal(jobs.archive_pages(spark, sample_dir), expected)
