"""Predict which screening results reviewers will close as not a match.

A Spark ML pipeline (indexing, one-hot encoding, logistic regression) learns
from reviewed results screened before a cut-off date and scores every result.
Features: rule id and name, hit result, whether a name was detected, how often
that name is detected, and the channel of the linked message.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.functions.text import normalised
from listsync.plans.screening_reports import is_not_match
from listsync.operators.joins import or_join
from listsync.sources.tables import Tables

TRAIN_BEFORE = "2026-05-01 00:00:00"
CATEGORICAL = ("rule", "rule_name_n", "hit_n", "channel_n", "name_band")


def result_features(results: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per result with its label (NULL when unreviewed) and model inputs."""
    links = or_join(results.select("log_id", "transaction_ref", "original_message_id"),
                    messages.select("id", "client_reference_no", F.upper(F.trim("channel")).alias("channel_n")),
                    [("transaction_ref", "client_reference_no"), ("original_message_id", "id")], how="inner")
    channel = links.groupBy("log_id").agg(F.min("channel_n").alias("channel_n"))
    name_counts = (results.where(F.col("detected_name").isNotNull())
                   .groupBy("detected_name").agg(F.count(F.lit(1)).alias("name_hits")))
    band = (F.when(F.col("detected_name").isNull(), "none")
             .when(F.col("name_hits") >= 100, "frequent").when(F.col("name_hits") >= 5, "repeated")
             .otherwise("rare"))
    label = F.when(F.col("manual_action").isNull(), F.lit(None)).when(is_not_match(), 1.0).otherwise(0.0)
    return (results.join(name_counts, "detected_name", "left").join(channel, "log_id", "left")
                   .select("log_id", "screened_at", label.alias("label"),
                           F.col("rule_id").cast("string").alias("rule"),
                           F.coalesce(F.nullif(normalised("rule_name"), F.lit("")), F.lit("(none)")).alias("rule_name_n"),
                           F.coalesce(F.nullif(normalised("hit_result"), F.lit("")), F.lit("(none)")).alias("hit_n"),
                           F.coalesce(F.nullif(F.col("channel_n"), F.lit("")), F.lit("(none)")).alias("channel_n"),
                           band.alias("name_band")))


def false_hit_model(train: DataFrame):
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)


def false_hit_classifier(results: DataFrame, messages: DataFrame, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """``log_id``, ``p_not_match`` in [0, 1] and ``labelled`` for every result."""
    features = result_features(results, messages).cache()
    train = features.where(F.col("label").isNotNull()
                           & (F.col("screened_at") < F.lit(train_before).cast("timestamp_ntz")))
    model = false_hit_model(train)
    scored = model.transform(features)
    features.unpersist()
    return scored.select("log_id", vector_to_array("probability")[1].alias("p_not_match"),
                         F.col("label").isNotNull().alias("labelled"))


def false_hit_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return false_hit_classifier(t.screen_results, t.pay_messages)
