"""Order and ties of the investigations, and the report of values that can't be staged, on rows made up for these tests."""

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql import types as T

from listsync.plans.investigation import recent_screenings, search_messages
from listsync.sources.staging import value_faults
from listsync.sources.tables import PAY_MESSAGES, SCREEN_RESULTS


def message(i, ref, day, body="x"):
    return i, ref, "c", datetime(2026, 6, day), body


def test_recent_screenings_come_newest_first_and_ties_at_the_border_go_by_id(spark):
    messages = spark.createDataFrame([message(5, "pacs.008-e", 20), message(4, "pacs.008-d", 20), message(3, "pacs.008-c", 21),
                                      message(2, "pacs.008-b", 20), message(1, "pacs.009-a", 22), message(6, "pacs.008-f", 1)],
                                     PAY_MESSAGES).repartition(3)
    result = lambda log, ref, i=None: (log, ref, i, "True", "n", 1, "r", None, datetime(2026, 6, 23))
    results = spark.createDataFrame([result(9, "pacs.008-b"), result(8, None, 2), result(7, "pacs.008-c", 3)], SCREEN_RESULTS)
    found = lambda n: [(r.id, r.log_id) for r in recent_screenings(messages, results, n=n).collect()]
    every = [(3, 7), (2, 8), (2, 9), (4, None), (5, None)]
    assert found(100) == every
    for n in range(1, 5):
        assert found(n) == every[:n]


def test_found_messages_come_newest_first(spark):
    days = [21, 25, 23, 20, 24, 22]
    messages = spark.createDataFrame([message(d, str(d), d, "a False Hit b") for d in days] + [message(1, "1", 26, "FALSE HIT")],
                                     PAY_MESSAGES).repartition(4)
    assert [r.client_reference_no for r in search_messages(messages).collect()] == ["25", "24", "23", "22", "21", "20"]


def test_every_value_that_does_not_fit_is_named(spark):
    shape = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("born", T.DateType())])
    rows = spark.createDataFrame([("1", "fits  ", "2026-01-31"), ("x", "far too long", "2026-02-30"), (None, None, None)],
                                 "id string, name string, born string")
    faults = value_faults(shape, required=("id", "name"), widths={"name": 4})
    found = rows.select(F.inline(faults)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("id", "invalid", None), ("name", "too_long", 12), ("born", "invalid", None), ("id", "missing", None), ("name", "missing", None)]))
