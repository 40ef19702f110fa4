"""A classifier for injection attempts, trained on field values labelled by analysts."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    try_divide,
)

from fleetlake.sources import files
from fleetlake.sources.scratch import materialize

NUM_FEATURES = 2**14

# Digits that are not part of a URL escape.
_NUMBER = r"[0-9](?<!%.|%..)[0-9]*+"

# A URL escape, a word, or any other single non-whitespace character.
_TOKEN = r"%[0-9a-f]{2}|\p{L}++|[^\s\p{Z}]"


def _normalize_text() -> Column:
    """Lowercase `field_value` and replace numbers with 0, since attackers vary case and numbers."""
    return regexp_replace(lower(coalesce("field_value", lit(""))), _NUMBER, "0")


def _with_features(df: DataFrame) -> DataFrame:
    """Hash `field_name` and the unigrams and bigrams of `text` into `features`."""
    tokens = regexp_extract_all("text", lit(_TOKEN), 0)
    field_token = concat_ws("", "field_name", lit(":"))
    with_bigrams = NGram(n=2, inputCol="tokens", outputCol="pairs").transform(
        df.withColumn("tokens", array_prepend(tokens, field_token))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("tokens", "pairs"))
    )


@dataclass(frozen=True)
class HostilityModel:
    """Scores (`field_name`, `field_value`) rows. All scores are 0 if `regression` is None."""

    regression: LogisticRegressionModel | None

    @classmethod
    def train(cls, labelled: DataFrame, path: str) -> "HostilityModel":
        """Train on rows with a non-null `hostile` label and save the model to a new directory."""
        example_counts = (
            labelled.dropna(subset="hostile")
            .withColumn("text", _normalize_text())
            .groupBy("field_name", "text", col("hostile").cast("double").alias("label"))
            .count()
        )
        examples = _with_features(example_counts).select("features", "label", "count")
        examples = materialize(examples, "examples")
        has_both_classes = examples.select("label").distinct().count() == 2
        if has_both_classes:
            estimator = LogisticRegression(
                weightCol="count",
                regParam=0.001,
                standardization=False,
                maxIter=15,
                tol=1e-4,
            )
            estimator.fit(examples).save(f"{path}/regression")
        files.create_json(
            labelled.sparkSession, f"{path}/model.json", {"trained": has_both_classes}
        )
        # Reload the model to drop the freshly fitted model's reference to the SparkSession, which
        # cannot always be serialized to executors.
        return cls.load(labelled.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HostilityModel":
        """Load a model saved by `train`."""
        is_trained = files.read_json(spark, f"{path}/model.json")["trained"]
        return cls(
            LogisticRegressionModel.load(f"{path}/regression") if is_trained else None
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1 and a `predicted_hostile` flag for scores of at least 0.5."""
        if self.regression:
            features = _with_features(df.withColumn("text", _normalize_text()))
            predictions = self.regression.transform(features)
            scored = predictions.withColumn("score", vector_to_array("probability")[1])
        else:
            scored = df.withColumn("score", lit(0.0))
        is_hostile = col("score") >= 0.5
        return scored.select(
            *df.columns, "score", is_hostile.alias("predicted_hostile")
        )


def precision_and_recall(scored: DataFrame) -> tuple[float | None, float | None]:
    """Return the precision and recall of `predicted_hostile` against non-null `hostile` labels."""
    label = col("hostile")
    prediction = col("predicted_hostile")
    true_positives = count_if(label & prediction)
    metrics = try_divide(true_positives, count_if(prediction)), try_divide(
        true_positives, count_if(label)
    )
    return tuple(scored.dropna(subset="hostile").agg(*metrics).first())
