"""Operators checked against brute-force versions and for partition independence."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listsync.operators.graph import connected_components, star_edges
from listsync.operators.ids import assign_consecutive_ids
from listsync.operators.joins import or_join

keys = st.one_of(st.none(), st.integers(0, 4))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(keys, keys), max_size=12), st.lists(st.tuples(keys, keys), max_size=12))
def test_or_join_equals_nested_loop(spark, left, right):
    lrows = [(i, a, b) for i, (a, b) in enumerate(left)]
    rrows = [(100 + i, a, b) for i, (a, b) in enumerate(right)]
    lrows += lrows[:2]  # repeated rows on the left must all count
    l_df = spark.createDataFrame(lrows, "lid long, la long, lb long")
    r_df = spark.createDataFrame(rrows, "rid long, ra long, rb long")
    got = sorted(tuple(r) for r in or_join(l_df, r_df, [("la", "ra"), ("lb", "rb")]).select("lid", "rid").collect())
    want = []
    for lid, la, lb in lrows:
        hits = [rid for rid, ra, rb in rrows if (la is not None and la == ra) or (lb is not None and lb == rb)]
        want += [(lid, rid) for rid in hits] or [(lid, None)]
    assert got == sorted(want, key=lambda t: (t[0], t[1] is None, t[1] or 0))


def test_or_join_plans_no_nested_loop(spark):
    l_df = spark.createDataFrame([(1, 2, 3)], "lid long, la long, lb long")
    r_df = spark.createDataFrame([(1, 2, 3)], "rid long, ra long, rb long")
    plan = or_join(l_df, r_df, [("la", "ra"), ("lb", "rb")])._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_consecutive_ids_do_not_depend_on_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"), F.lit("x").alias("v"))
    results = []
    for n in (1, 3, 16):
        out = assign_consecutive_ids(df.repartition(n), ["k"], 100, "new_id", partitions=n)
        results.append(sorted((r.k, r.new_id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [(k, 101 + k) for k in range(500)]


def test_components_match_brute_force(spark):
    pairs = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (7, "e"), (6, "e"), (8, "f")]
    df = spark.createDataFrame(pairs, "node long, grp string")
    nodes = df.select("node").distinct()
    comps = {r.node: r.component for r in connected_components(nodes, star_edges(df, "node", "grp")).collect()}
    assert comps == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 5, 8: 8}


def test_consecutive_ids_split_a_hot_key(spark):
    # One entity holds a third of the rows, each under its own name.
    hot = spark.range(0, 3000).select(F.lit(7).cast("long").alias("entity_id"),
                                      F.format_string("n%05d", F.col("id")).alias("name"))
    rest = spark.range(0, 6000).select((F.col("id") + 100).alias("entity_id"), F.lit("x").alias("name"))
    rows = hot.unionByName(rest)
    sizes = [r[1] for r in rows.repartitionByRange(12, "entity_id", "name")
             .groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 3000 / 2
    numbered = assign_consecutive_ids(rows, ["entity_id", "name"], 0, "n", partitions=12)
    got = [r.n for r in numbered.orderBy("entity_id", "name").collect()]
    assert got == list(range(1, 9001))
