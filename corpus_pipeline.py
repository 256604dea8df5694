"""From raw documents to token ids: filter, strip boilerplate, deduplicate, decontaminate, encode.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Null text is treated as empty. Rows are identified by id and text together, so null and
duplicate ids are safe. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankloom.llm import bpe
from bankloom.llm.decontamination import drop_contaminated
from bankloom.llm.jobs import load_tokenizer, read_corpus_table
from bankloom.llm.line_templates import drop_template_lines
from bankloom.llm.near_duplicates import drop_near_duplicates
from bankloom.llm.quality import fit_language_profiles, evaluate_quality
from bankloom.llm.rows import pack_rows, unpack_rows
from bankloom.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or do not match their language profile."""
    evaluated_df = evaluate_quality(
        pack_rows(docs, lang="lang", text="text"), fit_language_profiles(docs)
    )
    return unpack_rows(evaluated_df.filter("kept"))


def strip_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines, drop documents left blank as a result, and update `n_chars`.

    Each template is kept in its first document. Otherwise a cluster of near-duplicates, whose lines
    all recur, would be removed entirely instead of leaving one representative.
    """
    stripped_df = drop_template_lines(
        pack_rows(docs, doc_id="doc_id", text="text"), keep_first=True
    )
    is_changed = F.col("n_dropped") > 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(is_changed, length).otherwise(F.col("row.n_chars"))
    return unpack_rows(
        stripped_df.filter(~is_changed | F.col("text").rlike(r"\S")), **updates
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact or near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each `doc_id` with its `token_ids`, `n_tokens` and the SHA-256 of the decoded text."""
    tokenizer = load_tokenizer()
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_recurring_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
