"""Write pages to `.warc.zst` archives, deduplicating large payloads.

Each task attempt writes hidden, uniquely named staging files. The manifest of those files is
committed as a table, and only the files it lists are renamed to their final paths. Failed or
repeated task attempts therefore cannot lose or duplicate records.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.tasks import limit_batch_bytes
from bankloom.llm.warc.files import locate
from bankloom.llm.warc.frames import build_dictionary_frame
from bankloom.llm.warc.records import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    format_sha1_digest,
    serialize,
)
from bankloom.operators.skew import salted_join
from bankloom.storage.filesystem import exists, make_folder, qualify_path
from bankloom.storage.scratch import materialize

# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

DICTIONARY_BYTES = 64 << 10
# Each file's dictionary is trained on its first records, up to this many bytes.
DICTIONARY_SAMPLE_BYTES = 2 << 20

_MANIFEST_SCHEMA = "file string, records bigint, bytes bigint"
_INVALID_FIELD_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a folder that must not already exist.

    The payload is the full HTML in UTF-8, or empty if null. Among pages with identical payloads of
    at least `min_revisit_bytes`, the one with the largest id is written as a response and the rest
    as revisits. Null ids sort first, rows tied for the largest id are all responses, and duplicate
    rows produce duplicate records. A missing URL becomes `about:blank`. Other columns are ignored.

    A new file is started once the current one reaches `file_bytes`. Returns a manifest with `file`,
    `records` and `bytes` columns. Empty input produces an empty folder.
    """
    spark = pages_df.sparkSession
    limit_batch_bytes(spark)
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    make_folder(spark, folder)
    uri = quote(qualify_path(spark, folder), safe=":/@")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    write_partition = partial(
        _write_files, folder=uri, date=date, file_bytes=file_bytes
    )
    manifest_df = _deduplicate_payloads(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    manifest_df = materialize(manifest_df, "written_archives")
    return materialize(
        manifest_df.mapInArrow(_commit_files, _MANIFEST_SCHEMA), "archives"
    )


def _deduplicate_payloads(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each `page` with its `payload`, or with its `original` page if it is a revisit."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages_df = pages_df.select(
        F.struct("page_id", F.make_valid_utf8("url").alias("url")).alias("page"),
        F.unhex(F.sha1(payload)).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    originals_df = (
        pages_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    joined_df = salted_join(
        pages_df, materialize(originals_df, "originals"), ["digest"], ["page"], "left"
    )
    is_original = F.col("original.page_id").eqNullSafe(F.col("page.page_id"))
    is_revisit = F.col("original").isNotNull() & ~is_original
    return joined_df.select(
        "page",
        "digest",
        "size",
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _record(row: dict, date: str) -> bytes:
    def escape_url(page: dict) -> str:
        return _INVALID_FIELD_CHAR_PATTERN.sub(
            lambda match: quote(match[0]), page["url"] or UNKNOWN_URL
        )

    def make_record_id(page: dict) -> str:
        record_key = (
            f"{page['page_id']} {escape_url(page)} {row['digest'].hex()} {date}"
        )
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"

    page, original = row["page"], row["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_url(page),
        "WARC-Payload-Digest": format_sha1_digest(row["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields[PAGE_ID_FIELD] = quote(str(page["page_id"]))
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = escape_url(original)
        fields["WARC-Refers-To-Date"] = date
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {row['size']}\r\n\r\n"
    )
    return serialize(fields, http_header.encode() + (row["payload"] or b""))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (_record(row, date) for batch in batches for row in batch.to_pylist())
    while sample := _take_bytes(records, min(file_bytes, DICTIONARY_SAMPLE_BYTES)):
        uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        dictionary = _train_dictionary(sample)
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        filesystem, path = locate(uri)
        with filesystem.open_output_stream(
            _get_staging_path(path), None, 1 << 20
        ) as file:
            bytes_written = (
                file.write(build_dictionary_frame(dictionary)) if dictionary else 0
            )
            for record_count, record in enumerate(chain(sample, records), start=1):
                bytes_written += file.write(compressor.compress(record))
                if bytes_written >= file_bytes and record_count >= len(sample):
                    break
        yield pa.record_batch(
            {"file": [uri], "records": [record_count], "bytes": [bytes_written]}
        )


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for filesystem, path in map(locate, batch["file"].to_pylist()):
            try:
                filesystem.move(_get_staging_path(path), path)
            except OSError:
                # Another attempt of this task may have already committed the file.
                if filesystem.get_file_info(path).type != FileType.File:
                    raise
        yield batch


def _get_staging_path(path: str) -> str:
    folder, _, name = path.rpartition("/")
    return f"{folder}/_{name}.open"


def _take_bytes(records: Iterable[bytes], size: int) -> list[bytes]:
    sample = []
    for record in records:
        sample.append(record)
        if (size := size - len(record)) <= 0:
            break
    return sample


def _train_dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary on the sample, or return None if the sample is too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        return None
