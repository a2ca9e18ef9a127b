"""Log level classification, so that rows with a missing or nonstandard severity can be used in detection."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    regexp_replace,
)

from logscope.functions.text import distinct_words
from logscope.operators.percentiles import value_band
from logscope.schemas import LOG_LEVELS
from logscope.session import materialize

_NUM_HASH_FEATURES = 2**16
_DEFAULT_SEVERITY = "INFO"
# Matches a number, or a hex token or UUID starting at its first digit.
_NUMERIC_TOKEN = "[0-9][0-9a-fA-F-]*"


def train_severity_model(logs: DataFrame) -> PipelineModel | None:
    """Train a naive Bayes model on rows with a valid log level, or return None if there are none.

    Features are the message's words, the error signature, the status code and the latency's order of magnitude.
    Feature hashing keeps the model size independent of the vocabulary. Rows that differ only in numeric tokens
    are pre-aggregated into one weighted example.
    """
    examples = materialize(
        logs.filter(col("severity").isin(*LOG_LEVELS))
        .groupBy("severity", *_input_columns())
        .count()
    )
    if examples.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="severity", outputCol="_label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="_clues",
            outputCol="_features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(
            featuresCol="_features",
            labelCol="_label",
            weightCol="count",
            predictionCol="_level",
            rawPredictionCol="",
            probabilityCol="",
        ),
    ]
    return Pipeline(stages=stages).fit(_with_feature_tokens(examples))


def classify_severity(logs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``predicted`` log level, ignoring the row's existing severity. Requires no shuffle."""
    if model is None:
        return logs.withColumn("predicted", lit(_DEFAULT_SEVERITY))
    indexer, hashing_tf, classifier = model.stages
    predictions = classifier.transform(
        hashing_tf.transform(_with_feature_tokens(logs.select("*", *_input_columns())))
    )
    return predictions.select(
        *logs.columns,
        get(lit(indexer.labels), col("_level").cast("int")).alias("predicted")
    )


def _input_columns() -> list[Column]:
    return [
        regexp_replace(coalesce("message", lit("")), _NUMERIC_TOKEN, " ").alias(
            "_text"
        ),
        col("error_signature").alias("_signature"),
        col("status_code").alias("_status"),
        floor(col("status_code") / 100).alias("_status_class"),
        value_band(col("latency_ms"), bits=0).alias("_latency"),
    ]


def _with_feature_tokens(inputs: DataFrame) -> DataFrame:
    categorical_columns = ["_signature", "_status", "_status_class", "_latency"]
    tokens = array(
        *(
            concat_ws("=", lit(name), col(name).cast("string"))
            for name in categorical_columns
        )
    )
    return inputs.withColumn("_clues", concat(distinct_words(col("_text")), tokens))
