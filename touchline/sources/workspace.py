"""Working folders for checkpoints, sinks and tables a job writes.

Jobs write under the session's checkpoint folder (``spark.checkpoint.dir``,
a folder every executor can reach on a cluster).  Each run takes a fresh
subfolder, so runs never share or clear each other's files.  When no
checkpoint folder is set and the session runs in local mode, a temporary
folder on this machine is used instead; on a cluster the setting is
required.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def base_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc._jsc.sc().getCheckpointDir()
    if hasattr(configured, "isDefined"):
        configured = configured.get() if configured.isDefined() else None
    if configured:
        return str(configured).rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="touchline-")
        sc.setCheckpointDir(local)
        return sc._jsc.sc().getCheckpointDir().get().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The name of a new folder under the checkpoint folder for one run of ``name``."""
    return f"{base_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so that several readers share one computation."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
