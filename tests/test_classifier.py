"""The false-hit classifier separates held-out reviewed results."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from compare import data_dir
from listsync.plans.classifier import TRAIN_BEFORE, false_hit_classifier
from listsync.plans.screening_reports import is_not_match
from listsync.sources.tables import Tables


def test_held_out_auc(spark):
    t = Tables(spark, data_dir("sf0.01"))
    scores = false_hit_classifier(t.screen_results, t.pay_messages)
    held_out = (t.screen_results.where(F.col("manual_action").isNotNull()
                                       & (F.col("screened_at") >= F.lit(TRAIN_BEFORE).cast("timestamp_ntz")))
                .select("log_id", F.when(is_not_match(), 1.0).otherwise(0.0).alias("label")))
    rows = held_out.join(scores, "log_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_not_match", labelCol="label").evaluate(rows)
    assert auc >= 0.70
    assert scores.count() == t.screen_results.count()
    assert scores.where((F.col("p_not_match") < 0) | (F.col("p_not_match") > 1)).count() == 0
