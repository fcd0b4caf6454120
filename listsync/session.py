"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins from
# real shuffle sizes (a size-checked broadcast), coalesces small partitions
# and splits skewed join partitions such as the feed's hot entity.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "listsync", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with the recommended settings (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints and intermediate tables go here, never to a machine-local
    folder.  The setting is read from the session; a job fails clearly when
    it is missing instead of guessing a local path.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured is None:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def literal_rows(spark: SparkSession, schema, rows: list[tuple]) -> DataFrame:
    """A small DataFrame of literal rows built in the JVM (no Python worker involved).

    Used for run markers and empty frames, never for data.
    """
    from pyspark.sql import functions as F
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    parts = [spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
             for row in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stable_dir(spark: SparkSession, purpose: str, *identity: str) -> str:
    """A folder under the shared folder that is the same for the same ``identity`` (re-runs reuse it)."""
    import hashlib
    digest = hashlib.sha1("\x1f".join(identity).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/listsync/{purpose}/{digest}"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one job's output."""
    return f"{shared_dir(spark)}/listsync/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` once as a parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the frame
    only once (a checkpoint of an uncached frame computes it twice), and the
    written table survives the loss of any executor.  Use it where a frame is
    read several times or must not be recomputed (numbering, staging).
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"stage/{purpose}")
    df.write.parquet(path)
    return spark.read.parquet(path)
