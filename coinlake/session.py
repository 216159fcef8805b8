"""Session settings the lake relies on, and where jobs keep intermediate data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Every instant in the lake is UTC; calendar parts and date buckets depend on it.
LAKE_TIME_ZONE = "UTC"


def use_lake_time_zone(spark: SparkSession) -> None:
    """Make string parsing, calendar parts and day buckets use UTC."""
    spark.conf.set("spark.sql.session.timeZone", LAKE_TIME_ZONE)


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must exist. In local mode an unset one is replaced by a
    fresh temporary folder, which is also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="coinlake-")
    sc.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    """The SparkContext, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # a remote session exposes no SparkContext
        return None


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/coinlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage", compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared folder and read it back.

    Used where a result is read several times (gates, then writes) or where the source
    it came from is about to be overwritten. The written table survives executor loss,
    and as compressed columnar files it is several times smaller than an RDD checkpoint
    of the same rows; later reads prune it to the columns they need. ``zstd`` makes large texts smaller still.
    """
    path = job_dir(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
