"""Session-level helpers: where tables live and where jobs may write.

Jobs that write files (exports, streaming checkpoints, sinks read back) put them under
the shared folder the cluster names in ``spark.checkpoint.dir``, so that every executor
sees them and a lost executor does not lose them. A session without such a
folder gets one in its warehouse, which executors share as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or one in the warehouse if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/keyflow-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the shared folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/keyflow/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that several steps use."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
