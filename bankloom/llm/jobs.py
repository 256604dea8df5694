"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `benchmark` (item_id, text), `pages` (page_id, url,
html), `labels` (doc_id, quality, toxic) and `conversations` (conv_id, turn, role, text).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm import (
    bpe,
    chat,
    decontamination,
    language,
    quality,
    sharding,
    urls,
    warc,
)
from bankloom.llm.line_templates import drop_template_lines
from bankloom.llm.near_duplicates import cluster_near_duplicates
from bankloom.llm.rows import fingerprint
from bankloom.llm.tokenizer import Tokenizer
from bankloom.llm.warc.records import PAGE_ID_FIELD
from bankloom.operators.skew import skew_splittable_join
from bankloom.sources.tables import table_path
from bankloom.storage.scratch import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from `path`, defaulting to `TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
    return Tokenizer(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against its language profile and flag whether to keep it."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    return quality.evaluate_quality(
        documents, quality.fit_language_profiles(documents)
    ).drop("text", "lang")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to size-balanced shards, co-locating duplicates, and checksum each text.

    The `law` column names the balancing metric. `grown_shard` is null because this plan does not
    define where a row would move if a shard were added.
    """
    sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.estimate_stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        fingerprint().alias("fingerprint"),
    )
    return sharding.assign_shards(
        sizes, shards, group="fingerprint", size="size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask, and validate its turn order."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the removed lines."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return drop_template_lines(documents.select("doc_id", "text"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "text", "lang"
    )
    model = language.fit_language_model(documents.filter(~F.col("held_out")))
    return language.predict_language(documents, model).drop("text", "lang")


def tokenize_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_path)
    encoded = bpe.encode(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item id and its containment."""
    documents = read_corpus_table(spark, data_dir, "documents")
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(documents, items)


def archive_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record metadata."""
    folder = folder or new_scratch_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    index = warc.read_archives(spark, folder).select(
        "record_type",
        "record_id",
        "refers_to_record",
        F.col("fields")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(
        materialize(index, "warc_index"), ["page_id", *payload_cols]
    ).select(
        "page_id",
        *[F.coalesce(f"original.{name}", name).alias(name) for name in payload_cols],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that are exact duplicates or within a few edits of each other."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to reviews of pages with similar paths.

    The last number in a page's URL path is its `doc_id`. If that document is labelled, the page
    counts as reviewed, and is marked unwanted if the document is toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    last_number = F.regexp_extract(
        urls.extract_path(F.col("url")), r"(?<![0-9])([0-9]++)[^0-9]*+$", 1
    )
    url_doc_ids = pages.select("url", last_number.try_cast("bigint").alias("doc_id"))
    labels = read_corpus_table(spark, data_dir, "labels").select(
        F.col("doc_id").cast("bigint"),
        F.expr("quality = 0 OR toxic = 1").alias("unwanted"),
    )
    reviews = skew_splittable_join(url_doc_ids, labels.distinct(), ["doc_id"])
    return urls.classify_urls(pages, URL_RULES, reviews).drop("url")


JOBS = (
    document_quality,
    shard_documents,
    format_chats,
    strip_boilerplate,
    identify_languages,
    tokenize_documents,
    benchmark_leaks,
    archive_pages,
    group_near_duplicates,
    filter_urls,
)
