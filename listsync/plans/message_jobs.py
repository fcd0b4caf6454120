"""Jobs that load payment messages into the message store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listsync.session import fresh_dir
from listsync.sources.message_store import MessageStore, read_message_files
from listsync.sources.tables import table_path


def load_message_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the message table into a new store as one batch and return the store."""
    store = MessageStore(spark, fresh_dir(spark, "message_store"))
    path = table_path(tables_dir, "pay_messages")
    store.load(read_message_files(spark, path), batch_id="pay_messages")
    return store.read()
