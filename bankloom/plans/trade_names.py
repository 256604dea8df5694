"""Fuzzy matching of employer trade names to banks, independent of the match supplied by the feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName
from bankloom.functions.names import bank_name_key
from bankloom.functions.text import (
    ACCENTED_LETTERS,
    UNACCENTED_LETTERS,
    REPLACEMENT_CHARACTER,
    to_unaccented_upper,
    replace_text,
)
from bankloom.model import NOT_REPORTED
from bankloom.operators.aggregates import last_per_key
from bankloom.operators.filters import where_nonempty
from bankloom.operators.joins import enrich, find_unmatched
from bankloom.operators.sets import union_with_source_label
from bankloom.operators.similarity import edit_distance_join
from bankloom.operators.skew import skew_splittable_join
from bankloom.plans.registry import filter_valid_records
from bankloom.storage.scratch import materialize

# Stop words, such as legal forms and lines of business, that do not identify an institution.
GENERIC_WORDS = """
    BANCO BANK CAIXA CÂMBIO CIA CO COMPANHIA COOPERATIVA CORRETORA CRÉDITO DA DAS DE DIGITAL
    DISTRIBUIDORA DO DOS E EM FINANCEIRA FINANCIAL FINANCIAMENTO GROUP GRUPO HOLDING INSTITUIÇÃO
    INVESTIMENTO INVESTIMENTOS LIQUIDAÇÃO LTDA MICROCRÉDITO MOBILIÁRIOS MÚLTIPLO MÚTUA PAGAMENTO
    PAGAMENTOS RURAL SA SOCIEDADE TÍTULOS VALORES
""".split()

# Score for a trade name that matches only the first word of a bank name. It is divided by the
# number of banks that share that first word.
FIRST_WORD_MATCH_PERCENT = 90


def remove_generic_words(name: ColumnOrName) -> Column:
    """Remove generic words and return the rest as unaccented, uppercase, space-separated words.

    A generic word is recognised even if encoding errors corrupted its accented letters.
    """
    optional_accents = {
        ord(accented): f"{unaccented}?"
        for accented, unaccented in zip(ACCENTED_LETTERS, UNACCENTED_LETTERS)
    }
    generic_pattern = "|".join(
        word.translate(optional_accents) for word in GENERIC_WORDS
    )
    normalized = F.regexp_replace(
        to_unaccented_upper(name), rf"[./\p{{M}}{REPLACEMENT_CHARACTER}]", ""
    )
    words = F.regexp_replace(normalized, "[^A-Z0-9]+", " ")
    return F.trim(F.regexp_replace(words, rf"\b(?:{generic_pattern})\b ?", ""))


def build_bank_aliases(banks: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each normalised bank alias (`text`) to one trusted bank.

    A bank's aliases are its listed name, any brand that follows it after a dash, and every name in
    the registry history for its id. On conflict, listed names take precedence over registry names,
    then the latest bank row wins.
    """
    listed_banks = banks.select(
        F.col("line_id").alias("bank_line_id"), "cnpj", "segmento", "nome"
    )
    registry_aliases = skew_splittable_join(
        filter_valid_records(registry)
        .select("cnpj", F.col("nome_depara").alias("alias"))
        .distinct(),
        last_per_key(listed_banks, ["cnpj"], ["bank_line_id"]),
        ["cnpj"],
    )
    listed_aliases = listed_banks.filter(F.col("nome") != NOT_REPORTED).withColumn(
        "alias", bank_name_key()
    )
    alias_and_brand = F.array_distinct(
        F.array("alias", F.substring_index("alias", " - ", -1))
    )
    aliases = (
        union_with_source_label({0: registry_aliases, 1: listed_aliases}, "precedence")
        .withColumn("alias", F.explode(alias_and_brand))
        .withColumn("words", remove_generic_words("alias"))
        .withColumn("text", replace_text("words", " "))
    )
    deduplicated = last_per_key(
        aliases.drop("alias"), ["text"], ["precedence", "bank_line_id", "words"]
    )
    return deduplicated.drop("precedence")


def match_trade_names(
    employers: DataFrame,
    banks: DataFrame,
    registry: DataFrame,
    min_percent: int = 80,
    max_edit_distance: int = 2,
) -> DataFrame:
    """Match each row of the unioned employer feeds to a bank by `employer_name`, with a score.

    Names are compared without their generic words. The candidate with the highest `match_percent`
    is returned, even if it is below the threshold, and `match_kind` records how it was found:

    * `exact`: the normalised trade name equals one of the bank's aliases. The score is 100.
    * `first_word`: the trade name is the first word of an alias; see `FIRST_WORD_MATCH_PERCENT`.
    * `similar`: an alias is within `max_edit_distance` edits. The score is the percentage of
      characters that need no edit.
    * `none`: there is no candidate. The score is 0, and the bank columns are null.

    `is_accepted` is true if the score is at least `min_percent`, regardless of `match_kind`.
    `agrees_with_feed` is true if the feed's bank name is within `max_edit_distance` edits of the
    matched name; rows where it is false are worth reviewing manually.
    """
    aliases = where_nonempty(
        materialize(build_bank_aliases(banks, registry), "aliases"), ["text"]
    )
    employer_names = materialize(
        employers.select(
            "source_rank",
            "line_id",
            "employer_name",
            replace_text(remove_generic_words("employer_name"), " ").alias("left"),
            F.col("nome").alias("feed_nome"),
        ),
        "trade_names",
    )
    trade_names = employer_names.select(F.col("left").alias("text")).distinct()
    matches = _find_best_aliases(trade_names, aliases, max_edit_distance)
    matched_banks = skew_splittable_join(
        matches, aliases.withColumnRenamed("text", "right"), ["right"]
    )

    def is_within_edit_distance(left: Column, right: ColumnOrName) -> Column:
        return F.levenshtein(left, right, max_edit_distance) >= 0

    matches_alias = is_within_edit_distance(
        replace_text(remove_generic_words("feed_nome"), " "), "right"
    )
    matches_listed_name = is_within_edit_distance(
        _keep_ascii_letters("feed_nome"), _keep_ascii_letters(bank_name_key())
    )
    score = F.coalesce("score", F.lit(0))
    return enrich(employer_names, matched_banks, ["left"]).select(
        "source_rank",
        "line_id",
        "employer_name",
        F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
        "bank_line_id",
        "cnpj",
        "segmento",
        bank_name_key().alias("nome"),
        score.alias("match_percent"),
        (score >= min_percent).alias("is_accepted"),
        (matches_alias | matches_listed_name).alias("agrees_with_feed"),
    )


def _find_best_aliases(
    trade_names: DataFrame, aliases: DataFrame, max_edit_distance: int
) -> DataFrame:
    """Return the alias (`right`) with the highest `score` for each trade name (`left`)."""
    exact_matches = aliases.select("text", "text", F.lit(100.0)).toDF(
        "left", "right", "score"
    )
    bank_count = F.count_distinct(
        F.coalesce("cnpj", F.col("bank_line_id").cast("string"))
    )
    first_word_matches = aliases.groupBy(
        F.substring_index("words", " ", 1).alias("left")
    ).agg(
        F.max_by("text", F.struct("bank_line_id", "text")).alias("right"),
        (FIRST_WORD_MATCH_PERCENT / bank_count).alias("score"),
    )
    fuzzy_matches = edit_distance_join(
        find_unmatched(trade_names, aliases, ["text"]), aliases, max_edit_distance
    )
    max_length = F.greatest(F.length("left"), F.length("right"))
    fuzzy_matches = fuzzy_matches.withColumn(
        "score", 100 - 100 * F.col("distance") / max_length
    ).filter("score > 0")
    candidates = union_with_source_label(
        {
            "exact": exact_matches,
            "first_word": first_word_matches,
            "similar": fuzzy_matches,
        },
        "match_kind",
    )
    best_matches = last_per_key(candidates, ["left"], ["score", "right", "match_kind"])
    return best_matches.select(
        "left", "right", "match_kind", F.round("score").cast("int").alias("score")
    )


def _keep_ascii_letters(name: ColumnOrName) -> Column:
    """Uppercase a name and keep only ASCII letters and digits, which survive encoding errors."""
    return F.regexp_replace(F.upper(name), "[^A-Z0-9]+", "")
