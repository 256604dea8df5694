"""Bank size segment classifier, trained on banks with a known segment."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.functions import reports
from bankloom.functions.ids import pad_key
from bankloom.functions.numbers import BRAZILIAN_COUNT, parse_number
from bankloom.model import SEGMENTS
from bankloom.operators.joins import enrich_with_fallback
from bankloom.plans.delivery import with_group_name
from bankloom.plans.models import SEED, data_split
from bankloom.storage.scratch import materialize

# Keywords in a bank's name that are predictive of its size.
SEGMENT_KEYWORDS = (
    "BANCO",
    "CAIXA",
    "COOPERATIVA",
    "CORRETORA",
    "LTDA",
    "PAGAMENTO",
    "PRUDENCIAL",
)


def predict_segments(banks: DataFrame, complaints: DataFrame) -> DataFrame:
    """Predict every raw bank's size segment with a random forest.

    Features are the customer and complaint counts reported under the bank's id (falling back to
    its group name) and keyword flags for the institution type in its name.
    """
    size_features = {
        "customers": F.avg(F.log1p(parse_number("clientes_total", BRAZILIAN_COUNT))),
        "complaints": F.avg(F.log1p(parse_number("qtd_total", BRAZILIAN_COUNT))),
        "lines": F.log1p(F.count("*")),
    }
    reporter_stats = materialize(
        complaints.filter(reports.has_entity_key())
        .groupBy("tipo", reports.reporter_key().alias("key"))
        .agg(*[expr.alias(name) for name, expr in size_features.items()]),
        "reporter_sizes",
    )
    lookups_by_key = {
        "cnpj": reporter_stats.filter(reports.is_institution()).withColumnRenamed(
            "key", "cnpj"
        ),
        "group_name": reporter_stats.filter(reports.is_group()).withColumnRenamed(
            "key", "group_name"
        ),
    }
    keyed_banks = with_group_name(banks).withColumns(
        {
            "cnpj": pad_key("cnpj"),
            "known_segment": F.when(
                F.col("segmento").isin(*SEGMENTS), F.col("segmento")
            ),
        }
    )
    keyword_flags = [
        F.upper("nome").contains(keyword).cast("double").alias(keyword)
        for keyword in SEGMENT_KEYWORDS
    ]
    features_df = materialize(
        enrich_with_fallback(keyed_banks, lookups_by_key, list(size_features))
        .select(
            "line_id",
            "known_segment",
            data_split("known_segment"),
            *size_features,
            *keyword_flags
        )
        .fillna(-1.0),
        "segment_features",
    ).withColumn(
        "features", array_to_vector(F.array(*size_features, *SEGMENT_KEYWORDS))
    )

    segments = F.lit(list(SEGMENTS))
    train_df = features_df.filter(F.col("data_split") == "train")
    if train_df.isEmpty():
        predictions = features_df.withColumn("prediction", F.lit(None))
    else:
        label = (F.array_position(segments, F.col("known_segment")) - 1).cast("double")
        classifier = RandomForestClassifier(
            numTrees=12, featureSubsetStrategy="0.6", seed=SEED
        )
        predictions = classifier.fit(train_df.withColumn("label", label)).transform(
            features_df
        )
    predicted_segment = F.get(segments, F.col("prediction").cast("int")).alias(
        "predicted_segment"
    )
    return predictions.select(
        "line_id", "known_segment", "data_split", predicted_segment
    )
