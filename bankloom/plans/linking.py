"""Record linkage and entity resolution for institutions with inconsistently spelled names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions.ids import pad_key
from bankloom.functions.names import (
    bank_name_key,
    employer_name_key,
    normalize_bank_name,
    group_name_key,
)
from bankloom.functions.text import (
    REPLACEMENT_CHARACTER,
    has_encoding_errors,
    null_tokens,
    strip,
)
from bankloom.operators.aggregates import count_by_key, last_per_key
from bankloom.operators.fields import NULL_TOKENS
from bankloom.operators.filters import where_nonempty
from bankloom.operators.graph import connected_components, link_by_shared_value
from bankloom.operators.joins import enrich, find_unmatched
from bankloom.operators.sets import union_by_name
from bankloom.operators.similarity import jaccard_self_join, edit_distance_join
from bankloom.operators.skew import skew_splittable_join
from bankloom.storage.scratch import materialize


def match_normalized_names(employers: DataFrame, banks: DataFrame) -> DataFrame:
    """Match trusted employers to banks by `exact` name, falling back to normalized (`folded`) name.

    Returns the number of `candidates` and the last candidate in load order.
    """

    def build_bank_lookup(match_kind: str, join_key: Column) -> DataFrame:
        match = F.struct(
            F.lit(match_kind).alias("match_kind"),
            F.count("*").alias("candidates"),
            F.max("line_id").alias("bank_line_id"),
            F.max_by("cnpj", "line_id").alias("cnpj"),
        )
        return (
            banks.filter(join_key != "")
            .groupBy(join_key.alias(match_kind))
            .agg(match.alias(f"{match_kind}_match"))
        )

    keyed_employers = employers.select(
        "line_id",
        employer_name_key().alias("exact"),
        normalize_bank_name().alias("folded"),
    )
    keyed_employers = enrich(
        keyed_employers, build_bank_lookup("exact", bank_name_key()), ["exact"]
    )
    keyed_employers = enrich(
        keyed_employers, build_bank_lookup("folded", normalize_bank_name()), ["folded"]
    )
    return (
        keyed_employers.withColumn("match", F.coalesce("exact_match", "folded_match"))
        .select("line_id", "match.*")
        .fillna({"match_kind": "none", "candidates": 0})
    )


def find_nearest_bank_names(
    employers: DataFrame, banks: DataFrame, max_distance: int
) -> DataFrame:
    """Suggest a bank for each employer whose normalized bank name has no match.

    Returns the bank with the smallest edit distance, breaking ties by highest `line_id`, or null
    if none is within `max_distance`. All banks are considered; there is no prefix blocking.
    """
    normalized_banks = banks.select(normalize_bank_name(), "line_id", "nome").toDF(
        "text", "bank_line_id", "bank_nome"
    )
    bank_names = materialize(
        last_per_key(normalized_banks, ["text"], ["bank_line_id"]), "bank_names"
    )
    bank_names = where_nonempty(bank_names, ["text"])
    employer_names = where_nonempty(
        employers.select("line_id", normalize_bank_name().alias("text")), ["text"]
    )
    unmatched = materialize(
        find_unmatched(employer_names, bank_names, ["text"]), "missed_names"
    )

    candidate_pairs = edit_distance_join(unmatched, bank_names, max_distance)
    sort_key = F.struct("distance", -F.col("bank_line_id"))
    match_columns = ["bank_line_id", "bank_nome", "distance"]
    best_matches = (
        skew_splittable_join(
            candidate_pairs, bank_names.withColumnRenamed("text", "right"), ["right"]
        )
        .groupBy(F.col("left").alias("text"))
        .agg(F.min_by(F.struct(*match_columns), sort_key).alias("proposal"))
    )
    return enrich(unmatched, best_matches, ["text"]).select("line_id", "proposal.*")


def similar_bank_names(banks: DataFrame, threshold: float) -> DataFrame:
    """Find all similar pairs of distinct normalized bank names by trigram Jaccard similarity."""
    names = banks.select(normalize_bank_name().alias("text"))
    return jaccard_self_join(names, threshold).toDF("name_a", "name_b", "similarity")


def recover_garbled_names(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Suggest a spelling for each trusted bank name that still has encoding errors.

    A name from the complaint reports is a candidate if corrupting it at the same positions yields
    the bank's name; only non-ASCII characters get corrupted. It is suggested only if it is unique.

    To avoid pairwise comparison, each reported name is masked once per corruption mask found among
    bank names with the same ASCII skeleton, and the results are matched with an equi-join.
    """

    def mask_non_ascii(column: str) -> Column:
        return F.regexp_replace(column, r"\P{ASCII}", REPLACEMENT_CHARACTER).alias(
            "outline"
        )

    garbled_names = banks.filter(has_encoding_errors("nome")).select(
        "line_id", "nome", bank_name_key().alias("pattern")
    )
    corruption_mask = F.regexp_replace(
        "pattern", f"[^{REPLACEMENT_CHARACTER}]", "."
    ).alias("damage")
    distinct_masks = garbled_names.select(
        mask_non_ascii("pattern"), corruption_mask
    ).distinct()

    reported_names = complaints.select(
        F.col("instituicao_financeira").alias("name")
    ).distinct()
    valid_names = reported_names.filter(~has_encoding_errors("name"))
    reference_names = valid_names.withColumn("name", group_name_key("name")).distinct()
    masked_chars = F.zip_with(
        F.split("name", ""),
        F.split("damage", ""),
        lambda char, mask_char: F.when(
            mask_char == REPLACEMENT_CHARACTER, mask_char
        ).otherwise(char),
    )
    candidates = (
        enrich(
            reference_names.select("name", mask_non_ascii("name")),
            distinct_masks,
            ["outline"],
        )
        .groupBy(F.array_join(masked_chars, "").alias("pattern"))
        .agg(
            F.count("*").alias("candidates"),
            F.when(F.count("*") == 1, F.max("name")).alias("proposed_name"),
        )
    )
    return (
        enrich(garbled_names, candidates, ["pattern"])
        .drop("pattern")
        .fillna({"candidates": 0})
    )


def resolve_institutions(
    banks: DataFrame, complaints: DataFrame, registry: DataFrame
) -> DataFrame:
    """Cluster numeric ids from the raw sources into connected components linked by shared names.

    The `cluster_id` is the smallest id in the cluster.
    """
    source_records = union_by_name(
        [
            banks.select(F.col("cnpj").alias("id"), bank_name_key().alias("name")),
            complaints.select("cnpj_if", "instituicao_financeira").toDF("id", "name"),
            registry.select("codigo_cnpj8", "nome_entidade").toDF("id", "name"),
        ]
    )
    id_name_pairs = materialize(
        source_records.filter(strip("id").rlike(r"\A[0-9]+\z"))
        .select(
            pad_key("id").alias("node"),
            null_tokens(strip("name"), NULL_TOKENS).alias("name"),
        )
        .distinct(),
        "named_ids",
    )
    nodes = id_name_pairs.select("node").distinct()
    components = connected_components(
        nodes, link_by_shared_value(id_name_pairs, "node", "name")
    )
    components_with_size = enrich(
        components, count_by_key(components, ["component"]), ["component"]
    )
    return components_with_size.toDF("cnpj", "cluster_id", "cluster_size")
