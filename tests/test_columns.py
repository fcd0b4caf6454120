"""Column rules: references, birth dates, gender, settings and staging."""

from listsync.functions.dates import birth_date_fields
from listsync.plans.feed_details import entity_gender
from listsync.plans.ownership_flow import entity_reference_string, reference_overflow_entities
from listsync.sources.settings import run_settings
from listsync.sources.staging import stage_feed_names


def test_reference_order_and_nulls(spark):
    refs = spark.createDataFrame([(1, "b"), (1, None), (1, "a"), (1, "a"), (1, ""), (2, None)],
                                 "entity_id long, reference string")
    out = {r.entity_id: (r.reference, r.overflow) for r in entity_reference_string(refs).collect()}
    assert out == {1: (";a;a;b", False), 2: (None, False)}


def test_reference_limit_is_400_without_trailing_spaces(spark):
    rows = [(1, "x" * 399), (2, "x" * 400), (3, "x" * 399 + "   "), (4, "x" * 200), (4, "y" * 199)]
    refs = spark.createDataFrame(rows, "entity_id long, reference string")
    out = {r.entity_id: r.overflow for r in entity_reference_string(refs, notice="N").collect()}
    assert out == {1: False, 2: True, 3: False, 4: True}
    lengths = {r.entity_id: r.joined_length for r in reference_overflow_entities(refs).collect()}
    assert lengths == {2: 400, 4: 400}


def test_birth_date_parts(spark):
    rows = [("1970", "", ""), (None, "Jan", "5"), ("1970", "01", "05"), ("1970", "March", "3"),
            ("1970", "Feb", "30"), ("1970", "Feb", "32"), ("1970", None, "3"), ("1980", "Jun", None),
            ("1970", "jan", "5"), ("1970", "13", "1")]
    df = spark.createDataFrame(rows, "y string, m string, d string")
    dob, kind = birth_date_fields("y", "m", "d")
    out = [(r.dob, r.kind) for r in df.select(dob.alias("dob"), kind.alias("kind")).collect()]
    assert out == [(None, "invalid"), (None, "invalid"), ("19700105", "full"), ("19700303", "full"),
                   (None, "invalid"), (None, "invalid"), ("1970", "year_only"), ("1980", "year_only"),
                   (None, "invalid"), (None, "invalid")]


def test_gender_prefers_female(spark):
    rows = [(1, "Male", 0), (1, "Female", 0), (2, "Male ", 0), (3, "male", 0), (4, "Female", 1), (5, None, None)]
    df = spark.createDataFrame(rows, "entity_id long, gender string, deleted int")
    out = {r.entity_id: r.gender for r in entity_gender(df).collect()}
    assert out == {1: "F", 2: "M", 3: None}


def test_settings_always_one_row(spark):
    empty = spark.createDataFrame([], "module string, ctrl_key string, ctrl_val string")
    assert [tuple(r) for r in run_settings(empty).collect()] == [(None, None)]
    rows = [("WL", "ALT_STR_MASK", "6"), ("WL", "ALT_STR_MASK", "x"), ("WL", "ALT_STR_MASK", "12"),
            ("IDENT", "OTHER_METHOD", "99"), ("RPT", "ALT_STR_MASK", "127")]
    params = spark.createDataFrame(rows, "module string, ctrl_key string, ctrl_val string")
    assert [tuple(r) for r in run_settings(params).collect()] == [(12, "99")]


def test_staging_quarantine(spark):
    rows = [(1, None, 0, "20200101"), (2, "n" * 351, 0, None), (3, "n" * 350 + "  ", 0, None), (4, "ok", 1, None)]
    df = spark.createDataFrame(rows, "entity_id long, name string, alt_num int, updated_date string")
    out = sorted((r.entity_id, r.reason) for r in stage_feed_names(df).collect())
    assert out == [(1, "null_name"), (2, "long_name")]


def test_conform_schema(spark):
    from pyspark.sql import types as T
    from listsync.sources.staging import conform_schema
    schema = T.StructType([T.StructField("entity_id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("updated_date", T.StringType()), T.StructField("address", T.StringType())])
    rows = [("1", "ok", "20200101", "extra"), ("x", "bad id", "20200101", "e"), ("3", None, "20200101", "e"),
            ("4", "n" * 351, "20200101", "e"), ("5", "n" * 350 + " ", "20200101", "e")]
    df = spark.createDataFrame(rows, "entity_id string, name string, updated_date string, other string")
    valid, rejected = conform_schema(df, schema, not_null=("entity_id", "name"), widths={"name": 350})
    assert valid.columns == ["entity_id", "name", "updated_date", "address"]
    assert sorted(r.entity_id for r in valid.collect()) == [1, 5]
    assert all(r.address is None for r in valid.collect())
    assert sorted((r.name is None, r.reason) for r in rejected.collect()) == [
        (False, "null_entity_id"), (False, "wide_name"), (True, "null_name")]


def test_hour_and_week_ignore_the_session_zone(spark):
    from listsync.functions.dates import hour_start, week_start
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 8 March 2026 does not exist in New York; the wall clock must be kept as is.
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2026-01-04 23:30:00'")
        out = [(str(r.h), str(r.w)) for r in df.select(hour_start("t").alias("h"), week_start("t").alias("w")).collect()]
        assert out == [("2026-03-08 02:00:00", "2026-03-02"), ("2026-01-04 23:00:00", "2025-12-29")]
        assert dict(df.select(hour_start("t").alias("h")).dtypes)["h"] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
