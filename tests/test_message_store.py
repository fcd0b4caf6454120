"""Message store upserts: repeats collapse, later batches win, reloads change nothing."""

from datetime import datetime

import pytest

from listsync.session import fresh_dir
from listsync.sources.message_store import MessageStore

SCHEMA = "id long, client_reference_no string, channel string, created_date timestamp_ntz, raw_message string"


def _rows(store):
    return sorted((r.id, r.client_reference_no, r.raw_message) for r in store.read().collect())


def test_upsert_by_id(spark):
    t1, t2 = datetime(2026, 1, 1), datetime(2026, 1, 2)
    store = MessageStore(spark, fresh_dir(spark, "test_message_store"))
    first = spark.createDataFrame([(1, "a", "X", t1, "<m>1</m>"), (1, "a", "X", t1, "<m>1</m>"),
                                   (2, "b", "X", t1, "<m>2</m>"), (2, "b2", "X", t2, "<m>2b</m>"),
                                   (None, "z", "X", t1, "<m>?</m>")], SCHEMA)
    store.load(first, "b1")
    assert _rows(store) == [(1, "a", "<m>1</m>"), (2, "b2", "<m>2b</m>")]
    store.load(first, "b1")
    assert _rows(store) == [(1, "a", "<m>1</m>"), (2, "b2", "<m>2b</m>")]
    second = spark.createDataFrame([(1, "a-new", "X", t1, "<m>1 again</m>"), (3, "c", "X", t1, "<m>3</m>")], SCHEMA)
    store.load(second, "b2")
    expected = [(1, "a-new", "<m>1 again</m>"), (2, "b2", "<m>2b</m>"), (3, "c", "<m>3</m>")]
    assert _rows(store) == expected
    store.compact()
    assert _rows(store) == expected
    store.load(spark.createDataFrame([(3, "c2", "X", t1, "<m>3b</m>")], SCHEMA), "b3")
    assert _rows(store)[2] == (3, "c2", "<m>3b</m>")


def test_a_load_that_stopped_before_it_was_recorded_can_be_retried(spark, monkeypatch):
    t = datetime(2026, 1, 1)
    store = MessageStore(spark, fresh_dir(spark, "test_message_store"))
    batch = spark.createDataFrame([(1, "a", "X", t, "<m>1</m>"), (None, "z", "X", t, "<m>?</m>")], SCHEMA)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(store, "_record", stop)
        with pytest.raises(InterruptedError):
            store.load(batch, "b1")
    assert _rows(store) == []
    store.load(batch, "b1")
    assert _rows(store) == [(1, "a", "<m>1</m>")] and store.rejected().count() == 1
