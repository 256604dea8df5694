"""Join coverage and reconciliation reports: how well sources match and where data is dropped.

These reports aggregate by key before joining, so duplicate keys never cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom import model
from bankloom.functions.ids import pad_key
from bankloom.functions.names import bank_name_key, employer_name_key
from bankloom.functions.reports import is_group, is_institution
from bankloom.functions.text import normalize_text, has_value, strip
from bankloom.operators import sets
from bankloom.operators.aggregates import count_by_key
from bankloom.operators.joins import enrich, enrich_from_sources, find_unmatched
from bankloom.operators.profiling import count_where
from bankloom.operators.skew import skew_splittable_join
from bankloom.plans import delivery, totals


def compute_key_coverage(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Count the distinct ids in the raw bank list, in the raw complaints and in both."""
    counts_df = sets.count_keys(
        _select_bank_ids(banks), _select_complaint_ids(complaints), "cnpj"
    )
    return counts_df.toDF("bank_ids", "complaint_ids", "common_ids")


def common_ids(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return the ids present in both the raw bank list and the raw complaints."""
    return sets.intersect_keys(
        _select_bank_ids(banks), _select_complaint_ids(complaints), "cnpj"
    )


def find_unmatched_complaint_ids(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Return the ids in the raw complaints that are missing from the raw bank list."""
    return sets.subtract_keys(
        _select_complaint_ids(complaints), _select_bank_ids(banks), "cnpj"
    )


def compare_id_padding_strategies(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Count the complaint ids and rows that match a bank under each id padding mode.

    `keep`, `first` and `last` differ in how they handle overlong ids; `banks_only` leaves complaint
    ids unpadded. The modes are applied to the distinct ids rather than to every row.
    """
    bank_keys = {
        mode: pad_key("id", overflow=mode) for mode in ("keep", "first", "last")
    }
    complaint_keys = {**bank_keys, "banks_only": strip("id")}
    bank_keys["banks_only"] = pad_key("id")

    def unpivot_by_pad_mode(
        df: DataFrame,
        id_column: str,
        keys_by_mode: dict[str, Column],
        count_column: str,
    ):
        id_counts_df = count_by_key(
            df.select(F.col(id_column).alias("id")), ["id"], count_column
        )
        padded_keys = [key.alias(mode) for mode, key in keys_by_mode.items()]
        return id_counts_df.filter(has_value("id")).unpivot(
            count_column, padded_keys, "pad_mode", "key"
        )

    unpivoted_dfs = [
        unpivot_by_pad_mode(banks, "cnpj", bank_keys, "banks"),
        unpivot_by_pad_mode(complaints, "cnpj_if", complaint_keys, "lines"),
    ]
    key_counts_df = (
        sets.union_by_name(unpivoted_dfs)
        .groupBy("pad_mode", "key")
        .agg(F.sum("lines").alias("lines"), (F.count("banks") > 0).alias("is_listed"))
    )

    def build_match_stats(mode: str) -> Column:
        row_count = F.when(F.col("pad_mode") == mode, F.col("lines"))
        matched_row_count = F.when(F.col("is_listed"), row_count)
        return F.struct(
            F.lit(mode).alias("pad_mode"),
            F.count(row_count).alias("complaint_ids"),
            F.count(matched_row_count).alias("matched_ids"),
            F.coalesce(F.sum(matched_row_count), F.lit(0)).alias("matched_rows"),
        )

    return key_counts_df.agg(
        F.array(*map(build_match_stats, bank_keys)).alias("modes")
    ).select(F.inline("modes"))


def compute_employer_match_rate(employers: DataFrame, banks: DataFrame) -> DataFrame:
    """Compute row counts and the match rate for a left join of trusted employers to banks by name."""
    name_counts_df = enrich(
        count_by_key(
            employers.select(employer_name_key().alias("name")), ["name"], "employers"
        ),
        count_by_key(banks.select(bank_name_key().alias("name")), ["name"], "banks"),
        ["name"],
    )
    rows_per_employer = {
        "employer_rows": F.lit(1),
        "joined_rows": F.coalesce("banks", F.lit(1)),
        "matched_rows": F.col("banks"),
    }
    count_aggs = [
        F.coalesce(F.sum(F.col("employers") * multiplier), F.lit(0)).alias(name)
        for name, multiplier in rows_per_employer.items()
    ]
    return name_counts_df.agg(*count_aggs).withColumn(
        "match_rate", F.try_divide("matched_rows", "joined_rows")
    )


def unmatched_employers(employers: DataFrame, banks: DataFrame) -> DataFrame:
    """Return the trusted employers whose name key matches no trusted bank."""
    keyed_df = employers.select(
        "line_id", "employer_name", "nome", employer_name_key().alias("name")
    )
    return find_unmatched(
        keyed_df, banks.select(bank_name_key().alias("name")), ["name"]
    ).drop("name")


def count_denylist_near_misses(employers: DataFrame, denylist: DataFrame) -> DataFrame:
    """Count the trusted employers that match the denylist ignoring case, accents and spacing."""
    normalized_name = normalize_text("employer_name").alias("folded")
    denied_df = denylist.groupBy(normalized_name).agg(
        F.min("employer_name").alias("denied_name")
    )
    name_counts_df = count_by_key(employers, ["employer_name"]).select(
        "*", normalized_name
    )
    return skew_splittable_join(
        name_counts_df, denied_df.filter(F.col("folded") != ""), ["folded"]
    ).select("employer_name", "denied_name", "row_count")


def find_duplicate_join_keys(banks: DataFrame, employers: DataFrame) -> DataFrame:
    """Return the join keys that occur more than once in the trusted banks or employers."""
    keys_by_kind = {
        "bank_id": banks.select(F.col("cnpj").alias("key_value"), "line_id"),
        "bank_name": banks.select(bank_name_key().alias("key_value"), "line_id"),
        "employer_name": employers.select(
            employer_name_key().alias("key_value"), "line_id"
        ),
    }
    return (
        sets.union_with_source_label(keys_by_kind, "key_kind")
        .dropna(subset="key_value")
        .groupBy("key_kind", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def trace_entities(
    banks: DataFrame, employers: DataFrame, complaints: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Count the trusted rows whose name contains a search term, by term, source, id and spelling.

    Matching is case-insensitive but accent-sensitive. Each source is scanned once for all terms.
    """
    sources = {
        "banks": banks.select("cnpj", "nome"),
        "complaints": complaints.select("cnpj_if", "instituicao_financeira"),
        "employers": employers.select(F.lit(None).cast("string"), "nome"),
    }
    names_df = sets.union_with_source_label(
        {source: df.toDF("cnpj", "spelling") for source, df in sources.items()},
        "source_name",
    )
    matches_df = (
        names_df.withColumn("lower_case", F.lower("spelling"))
        .withColumn("term", F.explode(F.lit(list(terms))))
        .filter(F.col("lower_case").contains(F.lower("term")))
    )
    return count_by_key(matches_df, ["term", "source_name", "cnpj", "spelling"])


def compute_enrichment_coverage(banks: DataFrame, summary: DataFrame) -> DataFrame:
    """Count bank rows, summary rows, and the summary rows with a rating, complaints and both."""
    has_rating = F.col("geral").isNotNull()
    has_complaints = F.col("total_reclamacoes").isNotNull()
    conditions = {
        "summary_rows": F.lit(True),
        "with_rating": has_rating,
        "with_complaints": has_complaints,
        "with_both": has_rating & has_complaints,
    }
    bank_count = banks.agg(F.count("*")).scalar()
    return count_where(summary, conditions).select(
        bank_count.alias("bank_rows"), *conditions
    )


def audit_metric_sources(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Report the join key that supplied each trusted bank's metrics: `id`, `name` or `none`."""

    def get_metric_source(metric: str) -> Column:
        return (
            F.when(F.col(f"{metric}_by_cnpj").isNotNull(), "id")
            .when(F.col(f"{metric}_by_group_name").isNotNull(), "name")
            .otherwise("none")
        )

    sources = delivery.build_metric_sources(complaints)
    return enrich_from_sources(
        delivery.with_group_name(banks), sources, model.METRIC_COLUMNS
    ).select(
        "line_id",
        "cnpj",
        get_metric_source("total_reclamacoes").alias("total_source"),
        get_metric_source("indice_medio").alias("index_source"),
        get_metric_source("trimestres_com_reclamacao").alias("quarters_source"),
        F.col("total_reclamacoes_by_cnpj").alias("total_by_id"),
        F.col("total_reclamacoes_by_group_name").alias("total_by_name"),
    )


def reconcile_totals(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Summarize trusted complaint rows by whether they contribute to a bank's delivery total.

    Contributing rows match `by_id` or `by_name`. The rest are `unknown_id`, `unknown_name`,
    `other_tipo` or `shadowed` (every bank in the group already has a total under its own id).
    """
    complaint_totals_df = complaints.groupBy(
        "tipo", totals.metric_key().alias("key")
    ).agg(
        F.count("*").alias("lines"), F.sum(totals.parse_delivery_total()).alias("total")
    )

    bank_totals_df = enrich(
        banks, totals.compute_institution_metrics(complaints), ["cnpj"]
    )
    needs_group_total = F.bool_or(F.col("total_reclamacoes").isNull())
    bank_keys_by_type = {
        model.INSTITUTION: banks.select(
            F.col("cnpj").alias("key"), F.lit("by_id").alias("if_known")
        ).distinct(),
        model.GROUP: bank_totals_df.groupBy(bank_name_key().alias("key")).agg(
            F.when(needs_group_total, "by_name").otherwise("shadowed").alias("if_known")
        ),
    }
    unmatched_outcome = F.when(is_institution(), "unknown_id").when(
        is_group(), "unknown_name"
    )
    return (
        enrich(
            complaint_totals_df,
            sets.union_with_source_label(bank_keys_by_type, "tipo"),
            ["tipo", "key"],
        )
        .groupBy(
            F.coalesce("if_known", unmatched_outcome, F.lit("other_tipo")).alias(
                "outcome"
            )
        )
        .agg(
            F.sum("lines").alias("row_count"), F.sum("total").alias("total_reclamacoes")
        )
    )


def compare_employer_feeds(segment_feed: DataFrame, id_feed: DataFrame) -> DataFrame:
    """Compare each employer's latest matched bank between the two raw feeds."""

    def get_latest_matches(feed: DataFrame, feed_name: str) -> DataFrame:
        return (
            feed.dropna(subset="employer_name")
            .groupBy("employer_name")
            .agg(
                strip(F.max_by("nome", "line_id")).alias(f"nome_{feed_name}"),
                F.lit(True).alias(feed_name),
            )
        )

    match_status = (
        F.when(F.col("by_id").isNull(), "segment_only")
        .when(F.col("by_segment").isNull(), "id_only")
        .when(F.col("nome_by_segment").eqNullSafe(F.col("nome_by_id")), "agree")
        .otherwise("differ")
    )
    return (
        get_latest_matches(segment_feed, "by_segment")
        .join(get_latest_matches(id_feed, "by_id"), "employer_name", "full")
        .select(
            "employer_name",
            "nome_by_segment",
            "nome_by_id",
            match_status.alias("verdict"),
        )
    )


def _select_bank_ids(banks: DataFrame) -> DataFrame:
    return banks.select(pad_key("cnpj").alias("cnpj"))


def _select_complaint_ids(complaints: DataFrame) -> DataFrame:
    with_id_df = complaints.filter(strip("cnpj_if") != model.NOT_APPLICABLE)
    return with_id_df.select(pad_key("cnpj_if").alias("cnpj"))
