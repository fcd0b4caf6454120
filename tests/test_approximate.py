"""Approximate and sampled jobs checked against exact brute-force answers."""

import itertools

import duckdb
from pyspark.sql import functions as F

from compare import data_dir
from listsync.plans.feed_reports import approx_distinct_names_by_country
from listsync.plans.screening_reports import (approx_heavy_detected_names, approx_message_size_quantiles,
                                              review_sample)
from listsync.sources.tables import Tables, table_path


def _grams(s):
    return {s[i:i + 3] for i in range(len(s) - 2)}


def _brute_pairs(names):
    best = {}
    items = [(e, n, _grams(n)) for e, n in names if len(n) >= 3]
    for (ea, na, ga), (eb, nb, gb) in itertools.combinations(items, 2):
        if ea == eb:
            continue
        j = len(ga & gb) / len(ga | gb)
        if j >= 0.8:
            key = (min(ea, eb), max(ea, eb))
            best[key] = max(best.get(key, 0.0), j)
    return best


def test_distinct_names_by_country_within_five_percent(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    got = {r.country: r.names for r in approx_distinct_names_by_country(t.feed_names, t.feed_addresses).collect()}
    exact = dict(duckdb.sql(f"""
        SELECT a.country, count(DISTINCT (n.entity_id, rtrim(n.name)))
        FROM (SELECT DISTINCT entity_id, country FROM read_parquet('{table_path(folder, 'feed_addresses')}') WHERE deleted = 0) a
        JOIN read_parquet('{table_path(folder, 'feed_names')}') n USING (entity_id)
        WHERE n.name IS NOT NULL GROUP BY 1""").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] + 1 for c in exact)


def test_message_size_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    t = Tables(spark, folder)
    got = {r.channel: r for r in approx_message_size_quantiles(t.pay_messages).collect()}
    lengths = {}
    for channel, n in duckdb.sql(f"SELECT channel, length(raw_message) FROM read_parquet('{table_path(folder, 'pay_messages')}')").fetchall():
        lengths.setdefault(channel, []).append(n)
    for channel, values in lengths.items():
        values.sort()
        count = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[channel], field)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * count
            assert lo - 0.01 * count - 1 <= target <= hi + 0.01 * count + 1


def test_heavy_detected_names_bounds(spark):
    t = Tables(spark, data_dir("sf0.01"))
    total = t.screen_results.count()
    exact = {r.detected_name: r.n for r in t.screen_results.where(F.col("detected_name").isNotNull())
             .groupBy("detected_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.detected_name: r.hits for r in approx_heavy_detected_names(t.screen_results).collect()}
    assert {n for n, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[n] >= 0.009 * total and exact[n] - 0.001 * total <= got[n] <= exact[n] for n in got)


def test_review_sample_is_repeatable_and_sized(spark):
    t = Tables(spark, data_dir("sf0.01"))
    first = {r.log_id for r in review_sample(t.screen_results, 0.05, seed=7).collect()}
    again = {r.log_id for r in review_sample(t.screen_results.repartition(5), 0.05, seed=7).collect()}
    other = {r.log_id for r in review_sample(t.screen_results, 0.05, seed=8).collect()}
    n = t.screen_results.count()
    mean, sd = 0.05 * n, (n * 0.05 * 0.95) ** 0.5
    assert first == again and first != other
    assert abs(len(first) - mean) <= 4 * sd
