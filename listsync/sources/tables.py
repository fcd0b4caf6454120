"""Declared schemas of the input tables and a reader that applies them.

Every table is read with its declared schema, so a file with a drifting type
fails at the scan instead of deep inside a job, and only the columns a job
selects are read (Catalyst prunes the rest and pushes filters to parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


FEED_NAMES = _schema(("entity_id", _L), ("name", _S), ("alt_num", _I), ("updated_date", _S),
                     ("name_bits", _I), ("strength_bits", _I))
FEED_ENTITIES = _schema(("entity_id", _L), ("gender", _S), ("person_status", _S), ("deleted", _I))
FEED_ADDRESSES = _schema(("id", _L), ("entity_id", _L), ("address", _S), ("city", _S), ("country", _S),
                         ("deleted", _I))
FEED_IDENTS = _schema(("id", _L), ("entity_id", _L), ("ident_type", _S), ("ident_number", _S), ("deleted", _I))
FEED_DATES = _schema(("id", _L), ("entity_id", _L), ("date_type", _S), ("info_year", _S), ("info_month", _S),
                     ("info_day", _S), ("deleted", _I))
FEED_CATEGORIES = _schema(("entity_id", _L), ("category", _S), ("deleted", _I))
FEED_ALT_NAMES = _schema(("entity_id", _L), ("alt_num", _I), ("name_sub_type", _S))
FEED_REFS = _schema(("entity_id", _L), ("reference", _S))
SYS_PARAMS = _schema(("module", _S), ("ctrl_key", _S), ("ctrl_val", _S))

# Columns of a maintained list row, in storage order.  Both lists share them;
# ``gender`` is used by the main list only and ``iss_by`` by the ownership list.
LIST_COLUMNS = (
    ("ent_num", _L), ("list_name", _S), ("group_id", _L), ("spec_name", _S), ("remark", _S),
    ("updated_date", _S), ("d_ind", _S), ("tax_id", _S), ("tax_id_cd", _S), ("ident", _S),
    ("ident_o", _S), ("id_num", _S), ("dob", _S), ("address", _S), ("state", _S), ("country", _S),
    ("source", _S), ("enter_flag", _S), ("gender", _S), ("iss_by", _S), ("cre_user_id", _S),
    ("approved_by", _S), ("del_user_id", _S), ("approve_del_user_id", _S), ("cre_date", _TS),
    ("approved_date", _TS), ("del_date", _TS), ("approve_del_date", _TS), ("cre_date_utc", _TS),
    ("approved_date_utc", _TS), ("del_date_utc", _TS), ("approve_del_date_utc", _TS),
    ("updated_date_utc", _TS),
)
LIST_ENTRIES = _schema(*LIST_COLUMNS)

PAY_MESSAGES = _schema(("id", _L), ("client_reference_no", _S), ("channel", _S), ("created_date", _TS),
                       ("raw_message", _S))
SCREEN_RESULTS = _schema(("log_id", _L), ("transaction_ref", _S), ("original_message_id", _L),
                         ("hit_result", _S), ("detected_name", _S), ("rule_id", _L), ("rule_name", _S),
                         ("manual_action", _S), ("screened_at", _TS))

# Runs of the sync (unpublished ones were stopped), the lists as each run wrote them, and its change log.
SYNC_RUNS = _schema(("run_id", _L), ("run_ts", _TS), ("published_at", _TS))
LIST_VERSIONS = _schema(("run_id", _L), LIST_COLUMNS[1], LIST_COLUMNS[0], *LIST_COLUMNS[2:])
LIST_LOGS = _schema(("run_id", _L), ("list_name", _S), ("ent_num", _L), ("group_id", _L), ("spec_name", _S),
                    ("remark", _S), ("updated_date", _S), ("d_ind", _S), ("ident", _S), ("id_num", _S), ("dob", _S),
                    ("address", _S), ("state", _S), ("country", _S), ("enter_flag", _S), ("gender", _S),
                    ("cre_user_id", _S), ("del_user_id", _S), ("del_date", _TS), ("action_cd", _S), ("action_dt", _TS))
FEED_SNAPSHOTS = _schema(("snapshot_date", _S), *((f.name, f.dataType) for f in FEED_NAMES.fields))

SCHEMAS: dict[str, T.StructType] = {
    "feed_names": FEED_NAMES,
    "feed_entities": FEED_ENTITIES,
    "feed_addresses": FEED_ADDRESSES,
    "feed_idents": FEED_IDENTS,
    "feed_dates": FEED_DATES,
    "feed_categories": FEED_CATEGORIES,
    "feed_alt_names": FEED_ALT_NAMES,
    "feed_refs": FEED_REFS,
    "sys_params": SYS_PARAMS,
    "list_entries": LIST_ENTRIES,
    "pay_messages": PAY_MESSAGES,
    "screen_results": SCREEN_RESULTS,
    "sync_runs": SYNC_RUNS,
    "list_versions": LIST_VERSIONS,
    "list_logs": LIST_LOGS,
    "feed_snapshots": FEED_SNAPSHOTS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one parquet dataset per table)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema, optionally projecting ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).feed_names``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy whose table ``name`` is ``df`` (for example one dated feed snapshot)."""
        out = Tables(self.spark, self.folder)
        out._cache = {**self._cache, name: df}
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]
