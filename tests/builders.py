"""Small tables built inside the tests.  Names, ids and dates are made up."""

from __future__ import annotations

from datetime import datetime

from listsync.sources.tables import LIST_COLUMNS, LIST_ENTRIES

SNAPSHOT_SCHEMA = ("entity_id long, name string, updated_date string, address string, city string, "
                   "country string, ident_type string, ident_number string, dob string, gender string")


def list_row(ent_num, group_id, spec_name, remark, updated_date, d_ind, list_name="main", **extra):
    stamp = datetime(2020, 1, 2, 3, 4, 5)
    row = {c: None for c, _ in LIST_COLUMNS}
    row.update(ent_num=ent_num, list_name=list_name, group_id=group_id, spec_name=spec_name, remark=remark,
               updated_date=updated_date, d_ind=d_ind, tax_id="T", tax_id_cd="TC", ident="I", ident_o="IO",
               id_num="N1", dob="19700101", address="old address", state="old state", country="old country",
               source="old source", enter_flag="M", gender="M", iss_by="old iss", cre_user_id="creator",
               approved_by="approver", cre_date=stamp, approved_date=stamp, cre_date_utc=stamp,
               approved_date_utc=stamp, updated_date_utc=stamp)
    row.update(extra)
    return tuple(row[c] for c, _ in LIST_COLUMNS)


def list_frame(spark, rows):
    return spark.createDataFrame(rows, LIST_ENTRIES)


def snapshot_row(entity_id, name, updated_date, address="new address", city=None, country="new country",
                 ident_type="99", ident_number="X1", dob="19800101", gender="F"):
    return (entity_id, name, updated_date, address, city, country, ident_type, ident_number, dob, gender)


def snapshot_frame(spark, rows):
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
