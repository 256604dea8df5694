"""Hierarchical language identification: predict the family, then the language within it.

Each text is represented as a vector of hashed byte n-grams. One-vs-rest linear SVMs select the
family, and one-vs-one SVMs vote on the language within it. Each pairwise classifier is trained on
only its two languages, so its weights focus on features that separate closely related languages.
"""

import math
import warnings
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankloom.llm.rows import pack_rows, sanitize_text, unpack_rows
from bankloom.llm.tasks import make_batched_udf, split_words

UNDETERMINED = "und"

# ISO 639-1 codes by language family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo_aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayo_polynesian": ("id", "jv", "ms", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4
# Each classifier has 2 ** FEATURE_BITS 4-byte weights, so the broadcast model stays under 132 MB.
MAX_CLASSIFIERS = 1000

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TOLERANCE = 0.01
_MAX_EPOCHS = 500


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages grouped by family, with one row of `weights` per binary classifier.

    The one-vs-rest family classifiers come first, followed by each family's one-vs-one classifiers.
    """

    families: Sequence[Sequence[str]]
    weights: np.ndarray


def fit_language_model(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    texts_per_side: int = 1000,
    penalty: float = 1.0,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with no language label or no letters.

    Each classifier is trained in its own task on at most `texts_per_side` untruncated texts per
    class. The sample consists of the distinct texts with the smallest hashes, so duplicates count
    once and the result is independent of partitioning. A language not listed in `families` forms
    its own family. `penalty` is the SVM regularisation parameter C. Empty input produces a model
    with no languages.
    """
    labelled = (
        documents.select("lang", sanitize_text().alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    # `draw` is uniform between 0 and 1, so each language's count gives a sampling fraction that
    # fills the sample with a safety margin. Texts above that cutoff are never shuffled.
    counts = (
        labelled.groupBy("lang")
        .agg(F.count_distinct("draw"))
        .limit(MAX_CLASSIFIERS + 1)
    )
    oversample_size = texts_per_side + 10 * math.sqrt(texts_per_side) + 30
    sample_fractions = {
        language: oversample_size / n_texts for language, n_texts in counts.collect()
    }

    family_groups = _group_by_family(sorted(sample_fractions), families)
    binary_problems = _list_binary_problems(family_groups)
    if len(binary_problems) > MAX_CLASSIFIERS:
        raise ValueError(f"these languages need more than {MAX_CLASSIFIERS} machines")
    weights = np.zeros((len(binary_problems), 2**FEATURE_BITS), np.float32)
    if binary_problems:
        examples = _sample_training_examples(
            labelled, sample_fractions, binary_problems, texts_per_side
        )

        def fit_classifier(table: pa.Table) -> pa.Table:
            sorted_examples = table.sort_by(
                [("place", "ascending"), ("lang", "ascending")]
            )
            svm_weights = _fit_linear_svm(sorted_examples, penalty)
            return pa.table(
                {"machine": table["machine"][:1], "weights": [svm_weights.tobytes()]}
            )

        classifiers = examples.groupBy("machine").applyInArrow(
            fit_classifier, "machine int, weights binary"
        )
        for classifier_id, weight_bytes in classifiers.collect():
            weights[classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(family_groups, weights)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1 that increases with the SVM margins.

    Reads only `text`, without truncation. Returns `und` with a score of 0 if the text is null or
    has no letters, or if the model has no languages. Ties in the vote are broken by the sum of the
    margins, then by name. Duplicate rows get the same prediction. Empty input gives empty output.
    """
    weights = documents.sparkSession.sparkContext.broadcast(model.weights)
    families = model.families

    def predict(text: str) -> tuple[str, float]:
        if not families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        indices, values = _extract_features(text)
        return _select_language(families, (weights.value[:, indices] @ values).tolist())

    predict_udf = make_batched_udf(
        documents.sparkSession, predict, "struct<lang: string, score: double>"
    )
    predicted = pack_rows(documents, found=predict_udf(sanitize_text()))
    return unpack_rows(predicted, lang_pred="found.lang", score="found.score")


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a sparse unit vector of square-root n-gram frequencies."""
    padded_bytes = np.frombuffer(b" %s " % b" ".join(split_words(text)), np.uint8)
    hashes = np.ones(len(padded_bytes) + 1, np.uint32)
    counts = 0
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + padded_bytes[offset:]) * _HASH_MULTIPLIER
        counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=2**FEATURE_BITS)
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices.astype(np.int16), np.sqrt(
        nonzero_counts / nonzero_counts.sum()
    ).astype(np.float32)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        language: tuple(members)
        for members in families.values()
        for language in members
    }
    grouped = defaultdict(list)
    for language in languages:
        grouped[family_by_language.get(language, (language,))].append(language)
    return list(grouped.values())


def _list_binary_problems(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """Return the languages in the positive and negative class of each binary classifier."""
    languages = [language for family in families for language in family]
    one_vs_rest = [
        (family, [name for name in languages if name not in family])
        for family in families
    ]
    one_vs_one = [
        ([positive], [negative])
        for family in families
        for positive, negative in combinations(family, 2)
    ]
    return one_vs_rest + one_vs_one


def _sample_training_examples(
    labelled: DataFrame,
    sample_fractions: Mapping[str, float],
    binary_problems: list[tuple[list[str], list[str]]],
    texts_per_side: int,
) -> DataFrame:
    """Sample examples for each classifier, with an equal quota for each language in a class."""
    assignments = defaultdict(list)
    for classifier_id, classes in enumerate(binary_problems):
        for label, class_languages in zip((1, -1), classes):
            for language in class_languages:
                assignments[language].append(
                    [
                        classifier_id,
                        label,
                        max(1, texts_per_side // len(class_languages)),
                    ]
                )

    features_udf = make_batched_udf(
        labelled.sparkSession,
        _extract_features,
        "struct<places: array<smallint>, values: array<float>>",
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy("draw", "text")
    )
    assignment = F.col("seat")
    return (
        labelled.filter(F.col("draw") <= _lookup_by_language(sample_fractions))
        .distinct()
        .select("lang", "text", sample_rank.alias("place"))
        .select("lang", "place", features_udf("text").alias("features"))
        .withColumn("seat", F.explode(_lookup_by_language(assignments)))
        .filter(F.col("place") <= assignment[2])
        .select(
            assignment[0].alias("machine"),
            assignment[1].alias("sign"),
            "lang",
            "place",
            "features.*",
        )
    )


def _lookup_by_language(values: Mapping[str, object]) -> Column:
    entries = [F.lit(item) for entry in values.items() for item in entry]
    return F.create_map(*entries)[F.col("lang")]


def _fit_linear_svm(examples: pa.Table, penalty: float) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    vectors = [
        (indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in zip(examples["places"], examples["values"])
    ]
    labels = examples["sign"].to_pylist()
    weights = np.zeros(2**FEATURE_BITS)
    duals = [0.0] * len(labels)
    ridge = 1 / (2 * penalty)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            indices, values = vectors[row]
            gradient = (
                labels[row] * float(weights[indices] @ values) - 1 + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    else:
        warnings.warn(
            f"a machine had not converged after {_MAX_EPOCHS} passes", stacklevel=2
        )
    return weights.astype(np.float32)


def _select_language(
    families: Sequence[Sequence[str]], margins: list[float]
) -> tuple[str, float]:
    family_index = max(range(len(families)), key=margins.__getitem__)
    pair_offset = len(families) + sum(
        math.comb(len(family), 2) for family in families[:family_index]
    )
    pairwise_margins = {language: [] for language in families[family_index]}
    for (positive, negative), margin in zip(
        combinations(pairwise_margins, 2), margins[pair_offset:]
    ):
        pairwise_margins[positive].append(margin)
        pairwise_margins[negative].append(-margin)

    def tally_votes(language: str) -> tuple[int, float]:
        return sum(margin > 0 for margin in pairwise_margins[language]), sum(
            pairwise_margins[language]
        )

    best_language = max(pairwise_margins, key=tally_votes)
    min_margin = min([margins[family_index], *pairwise_margins[best_language]])
    return best_language, (1 + math.tanh(2 * min_margin)) / 2
