"""Corpus test data. All texts are synthetic, and their anomalies are intentional."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
TABLES = ("documents", "benchmark", "pages", "labels", "conversations")

FUNCTION_WORDS = {
    "en": "the of and to a in is that it for",
    "de": "der die und in den von zu das mit sich",
    "fr": "de la le et les des en un du une",
    "es": "de la que el en y los se del las",
}
SYLLABLES = {
    "en": "th ing er ly ow igh st ck ea ou wh ed",
    "de": "sch ung ei keit pf tz ü ö ver ge ach lich",
    "fr": "eau oi ment è ç ille eux ai qu tion é ou",
    "es": "ción ado ñ ez ue os ar ll ía ja rr ie",
}

# Column names that the operators use internally, added to input tables to test for collisions.
INTERNAL_COLUMN_NAMES = """
    row key fingerprint words size group serial verdict found lines drops node _salt _left_hash
    a.b `
""".split()


def words(seed: int, count: int, lang: str = "en") -> list[str]:
    """Generate prose-like words: about a third are function words of `lang`, the rest synthetic."""
    rng = random.Random(f"{lang}{seed}")
    function_words = FUNCTION_WORDS[lang].split()
    syllables = SYLLABLES[lang].split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return [generate_word() for _ in range(count)]


def make_prose(seed: int, count: int = 120, lang: str = "en") -> str:
    """Format the output of `words` as a single line of sentences."""
    tokens = words(seed, count, lang)
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def documents(spark: SparkSession, texts: list, lang: str | None = "en") -> DataFrame:
    """Create a DataFrame of documents in one language, with sequential ids starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
    )


def with_colliding_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column with the sentinel value 'mine' for each internal column name and extra name."""
    return df.select(
        "*",
        *[F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)],
    )


def preserves_colliding_columns(df: DataFrame, but: tuple[str, ...] = ()) -> bool:
    """Check that the internal-name columns from `with_colliding_columns` are intact and no name repeats."""
    rows = df.collect()
    names = set(INTERNAL_COLUMN_NAMES) - set(but)
    has_unique_names = len({name.lower() for name in df.columns}) == len(df.columns)
    return (
        has_unique_names
        and bool(rows)
        and all(row[name] == "mine" for row in rows for name in names)
    )


def write_tables(folder: Path, **tables: DataFrame) -> str:
    """Write tables as Parquet in the directory layout that the jobs expect."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def query_corpus(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables present in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(query).fetchall()
