"""Reports over screening results: per-rule summaries, review backlog and rates,
frequent names, repeatable review samples and approximate profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listsync.functions.dates import week_start
from listsync.functions.text import normalised
from listsync.sources.tables import Tables


def is_true_hit(c: str = "hit_result") -> Column:
    return F.lower(F.col(c)) == "true"


def is_not_match(c: str = "manual_action") -> Column:
    return normalised(c) == "not match"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def screening_hit_summary(results: DataFrame) -> DataFrame:
    """Per rule: rows, true hits, reviewer false hits, unreviewed rows and the usual rule name."""
    return results.groupBy("rule_id").agg(
        F.mode("rule_name", True).alias("rule_name"),
        F.count(F.lit(1)).alias("results"),
        _count_if(is_true_hit()).alias("true_hits"),
        _count_if(is_not_match()).alias("not_match"),
        _count_if(F.col("manual_action").isNull()).alias("unreviewed"),
    )


def false_hit_rate_by_rule(results: DataFrame) -> DataFrame:
    """Monthly share of reviewed results closed as not a match, per rule."""
    month = F.trunc(F.to_date("screened_at"), "month").alias("month")
    agg = results.groupBy("rule_id", month).agg(
        F.count("manual_action").alias("reviewed"), _count_if(is_not_match()).alias("not_match"))
    return agg.withColumn("rate", F.when(F.col("reviewed") > 0, F.col("not_match") / F.col("reviewed")))


def reviewer_backlog(results: DataFrame) -> DataFrame:
    """Unreviewed results (and unreviewed true hits) per rule and ISO week (Monday)."""
    week = week_start("screened_at").alias("week")
    return (results.where(F.col("manual_action").isNull()).groupBy("rule_id", week)
                   .agg(F.count(F.lit(1)).alias("open_results"), _count_if(is_true_hit()).alias("open_true_hits")))


def top_detected_names(results: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most detected names (trimmed), ties by name; ranked 1..k."""
    counts = (results.select(F.trim("detected_name").alias("detected_name")).where(F.col("detected_name").isNotNull())
              .groupBy("detected_name").agg(F.count(F.lit(1)).alias("hits")))
    top = counts.orderBy(F.col("hits").desc(), F.col("detected_name").asc()).limit(k)
    # At most k rows reach this window, so ranking them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("detected_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "detected_name", "hits")


def review_sample(results: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each result chosen independently with probability ``fraction``, decided by (seed, log_id) alone."""
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("log_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return results.where(u < fraction).select("log_id", "rule_id", "hit_result", "manual_action")


def approx_heavy_detected_names(results: DataFrame, share: float = 0.01) -> DataFrame:
    """Detected names holding at least ``share`` of all result rows.

    Counts per name are exact (a combinable aggregate, so only one partial
    count per name and partition is shuffled), which meets any tolerance the
    approximate form allows.
    """
    total = results.select(F.count(F.lit(1))).scalar()
    counts = (results.where(F.col("detected_name").isNotNull()).groupBy("detected_name")
              .agg(F.count(F.lit(1)).alias("hits")))
    return counts.where(F.col("hits") >= total * F.lit(share))


def approx_message_size_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of body length per channel.

    ``percentile_approx`` keeps a bounded summary per channel and partition;
    its rank error is at most 1/``accuracy`` of the rows.
    """
    q = F.percentile_approx(F.length("raw_message"), [0.5, 0.9, 0.99], accuracy)
    return (messages.groupBy("channel").agg(q.alias("_q"))
                    .select("channel", F.col("_q")[0].cast("int").alias("p50"),
                            F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


# -- jobs over a table folder ------------------------------------------------

def screening_hit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screening_hit_summary(Tables(spark, tables_dir).screen_results)


def false_hit_rate_by_rule_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return false_hit_rate_by_rule(Tables(spark, tables_dir).screen_results)


def reviewer_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_backlog(Tables(spark, tables_dir).screen_results)


def top_detected_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_detected_names(Tables(spark, tables_dir).screen_results)


def review_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_sample(Tables(spark, tables_dir).screen_results)


def approx_heavy_detected_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_detected_names(Tables(spark, tables_dir).screen_results)


def approx_message_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_message_size_quantiles(Tables(spark, tables_dir).pay_messages)
