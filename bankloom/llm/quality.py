"""Quality filters that check whether a document resembles typical prose in its language.

Each text is summarised by two histograms: characters by class, and words over the language's most
common words plus an out-of-vocabulary bin. Each is compared with the language's reference profile
by Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). The first detects
all-caps text, symbol spam and numeric dumps; the second, menus, keyword lists and keyword stuffing.

Profiles are fitted in two scans of the corpus. Evaluation takes a third scan and needs no shuffle.
"""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.llm.rows import pack_rows, sanitize_text, unpack_rows
from bankloom.llm.tasks import make_batched_udf, limit_batch_bytes, split_words
from bankloom.operators.ordering import top_n_per_group

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "prose_mark",
    "symbol",
    "other",
)
# Punctuation used in ordinary prose. All other punctuation is classified as "symbol".
PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿…、。，"
# Characters counted by `n_symbols`.
SYMBOLS = "#*$%&|<>"

_MAX_BUFFERED_WORDS = 500_000
_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "reason": "string",
    "reference_lang": "string",
    "char_distance": "double",
    "word_distance": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy.

    Attributes:
        min_words: Shorter documents are rejected.
        max_repeated_percent: Maximum percentage of words that may be in repeated trigrams.
        max_char_distance, max_word_distance: Maximum distance from the reference profile for a
            very long text.
        min_chars_to_compare, min_words_to_compare: Minimum sample size for a reliable histogram.
            Below it, the distance is null and the check is skipped.
        noise_allowance: Tolerance for sampling noise, which is greater for shorter texts. The
            thresholds are widened by this multiple of the divergence expected by chance.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.2
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageProfile:
    """A language's typical distributions over character classes and common versus other words."""

    char_shares: Sequence[float]
    common_words: Sequence[bytes]
    word_shares: Sequence[float]


def fit_language_profiles(
    documents: DataFrame, vocab_size: int = 20, max_languages: int = 1000
) -> dict[str, LanguageProfile]:
    """Fit a reference profile for each non-null `lang` from its texts with at least one word.

    The corpus need not be clean. Common words are ranked by document frequency, duplicates count
    once towards the distributions, and character frequencies are medians, which are robust to a
    minority of junk. Only the `max_languages` largest languages are profiled, to bound result size.
    """
    limit_batch_bytes(documents.sparkSession)
    labelled_texts = documents.select("lang", sanitize_text().alias("text")).dropna(
        subset=["lang"]
    )
    language_counts = (
        labelled_texts.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = [row.lang for row in language_counts.limit(max_languages).collect()]
    vocabulary = _find_most_common_words(
        labelled_texts.filter(F.col("lang").isin(languages)), vocab_size
    )

    def compute_frequencies(language: str, text: str) -> np.ndarray | None:
        if not (word_counts := Counter(split_words(text))):
            return None
        histograms = character_histogram(text), _word_histogram(
            word_counts, vocabulary[language]
        )
        return np.concatenate([counts / counts.sum() for counts in histograms])

    frequencies_udf = make_batched_udf(
        documents.sparkSession, compute_frequencies, "array<double>"
    )
    num_classes = len(CHARACTER_CLASSES)
    # Rounding limits each median to 1,001 distinct values, regardless of corpus size.
    char_medians = [
        F.median(F.round(F.get("shares", i), 3)) for i in range(num_classes)
    ]
    word_means = [
        F.round(F.avg(F.get("shares", num_classes + i)), 8)
        for i in range(vocab_size + 1)
    ]
    profiles = (
        labelled_texts.filter(F.col("lang").isin(list(vocabulary)))
        .select("lang", frequencies_udf("lang", "text").alias("shares"))
        .distinct()
        .groupBy("lang")
        .agg(F.array(*char_medians), F.array(*word_means))
    )
    return {
        language: LanguageProfile(
            char_freqs,
            vocabulary[language],
            word_freqs[: len(vocabulary[language]) + 1],
        )
        for language, char_freqs, word_freqs in sorted(profiles.collect())
    }


def evaluate_quality(
    documents: DataFrame,
    references: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, a `kept` flag and, for rejected documents, a `reason`.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars` (code points
    in words), `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words in trigrams that occur more than once). `base_failed` flags texts that
    are too short or too repetitive, including null and empty ones. The others are kept unless
    `char_distance` or `word_distance` from `reference_lang` exceeds its threshold.

    If `lang` is null or has no profile, the text is compared with the language whose common words
    it uses most, with ties broken by name. With no profiles, only the base rules apply. Texts of
    any length are evaluated in full, as are duplicate rows, and empty input produces empty output.
    """
    result_type = (
        "struct<"
        + ", ".join(f"{name}: {dtype}" for name, dtype in _METRIC_TYPES.items())
        + ">"
    )
    evaluate_udf = make_batched_udf(
        documents.sparkSession,
        partial(_evaluate_document, references, rules),
        result_type,
    )
    evaluated = pack_rows(documents, verdict=evaluate_udf("lang", sanitize_text()))
    return unpack_rows(evaluated, **{name: f"verdict.{name}" for name in _METRIC_TYPES})


def jensen_shannon_distance(first: Sequence[float], second: Sequence[float]) -> float:
    """Return the square root of the base-2 Jensen-Shannon divergence between two histograms."""
    probs = np.array([first, second], dtype=float)
    probs /= np.maximum(probs.sum(axis=1, keepdims=True), np.finfo(float).tiny)
    ratios = np.divide(
        2 * probs, probs[0] + probs[1], out=np.ones_like(probs), where=probs > 0
    )
    return math.sqrt(max(0.0, float((probs * np.log2(ratios)).sum()) / 2))


def character_histogram(text: str) -> np.ndarray:
    """Count a text's characters by `CHARACTER_CLASSES`."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.bincount(
        _CLASS_BY_CODE_POINT.take(code_points, mode="clip"),
        minlength=len(CHARACTER_CLASSES),
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in PROSE_PUNCTUATION:
        return "prose_mark"
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return "capital"
    class_by_category = {
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "P": "symbol",
        "S": "symbol",
    }
    return class_by_category.get(category[0], "other")


# Covers the first four Unicode planes. Higher code points clip to the last entry, which is "other".
_CLASS_BY_CODE_POINT = np.array(
    [
        CHARACTER_CLASSES.index(_classify_character(chr(code)))
        for code in range(0x40000)
    ],
    np.uint8,
)


def _find_most_common_words(
    labelled_texts: DataFrame, vocab_size: int
) -> dict[str, list[bytes]]:
    partial_counts = labelled_texts.mapInArrow(
        _count_document_frequencies, "lang string, word binary, texts bigint"
    )
    doc_frequencies = partial_counts.groupBy("lang", "word").agg(
        F.sum("texts").alias("texts")
    )
    top_words = top_n_per_group(
        doc_frequencies, vocab_size, ["lang"], [F.desc("texts"), "word"], "place"
    )
    vocabulary = defaultdict(list)
    for row in sorted(top_words.collect(), key=lambda row: row.place):
        vocabulary[row.lang].append(bytes(row.word))
    return dict(vocabulary)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate document frequencies within a task, flushing when the buffer grows too large."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        while counts:
            language, word_counts = counts.popitem()
            columns = {
                "lang": pa.repeat(language, len(word_counts)),
                "word": pa.array(word_counts.keys(), pa.binary()),
                "texts": pa.array(word_counts.values(), pa.int64()),
            }
            yield pa.record_batch(columns)

    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            counts[language].update(set(split_words(text)))
        if sum(map(len, counts.values())) > _MAX_BUFFERED_WORDS:
            yield from flush()
    yield from flush()


def _word_histogram(word_counts: Counter, common_words: Sequence[bytes]) -> np.ndarray:
    common_counts = [word_counts.get(word, 0) for word in common_words]
    return np.array([*common_counts, word_counts.total() - sum(common_counts)])


def _compute_base_metrics(text: str) -> dict[str, int]:
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    whitespace_count = len(encoded) - sum(map(len, words))
    return {
        "n_words": len(words),
        "word_chars": len(text) - whitespace_count,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_words_in_repeated_ngrams(words),
    }


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    positions = range(max(0, len(words) - 2))
    first_positions = np.fromiter(
        map({}.setdefault, zip(words, words[1:], words[2:]), positions), int
    )
    repeat_positions = np.flatnonzero(first_positions != np.arange(len(positions)))
    starts = np.concatenate([repeat_positions, first_positions[repeat_positions]])
    covered = np.zeros(len(words), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return int(covered.sum())


def _evaluate_document(
    references: Mapping[str, LanguageProfile],
    rules: QualityRules,
    language: str | None,
    text: str,
) -> dict:
    result = _compute_base_metrics(text)
    scaled_repeat_limit = rules.max_repeated_percent * result["n_words"]
    violations = {
        "too_short": result["n_words"] < rules.min_words,
        "repetitive": 100 * result["n_repeat_words"] > scaled_repeat_limit,
    }
    result["base_failed"] = any(violations.values())

    def check_distance(
        counts: np.ndarray,
        expected: Sequence[float],
        min_count: int,
        max_distance: float,
    ):
        if counts.sum() < max(min_count, 1):
            return None, False
        distance = jensen_shannon_distance(counts, expected)
        # Characters within a word are correlated, so both histograms use word count as sample size.
        sampling_noise = (len(counts) - 1) / (
            8 * math.log(2) * max(result["n_words"], 1)
        )
        return (
            distance,
            distance**2 > max_distance**2 + rules.noise_allowance * sampling_noise,
        )

    if references:
        word_counts = Counter(split_words(text))
        if language not in references:
            language = _find_closest_language(word_counts, references)
        profile = references[language]
        result["reference_lang"] = language
        result["char_distance"], violations["unusual_characters"] = check_distance(
            character_histogram(text),
            profile.char_shares,
            rules.min_chars_to_compare,
            rules.max_char_distance,
        )
        result["word_distance"], violations["unusual_words"] = check_distance(
            _word_histogram(word_counts, profile.common_words),
            profile.word_shares,
            rules.min_words_to_compare,
            rules.max_word_distance,
        )
    reason = next(
        (name for name, is_violated in violations.items() if is_violated), None
    )
    return result | {"kept": reason is None, "reason": reason}


def _find_closest_language(
    word_counts: Counter, references: Mapping[str, LanguageProfile]
) -> str:
    def count_common_words(language: str) -> int:
        return sum(
            word_counts.get(word, 0) for word in references[language].common_words
        )

    return max(sorted(references), key=count_common_words)
