"""Where jobs keep intermediate and output tables.

Everything lands under the shared folder the cluster names in
``spark.checkpoint.dir`` (or a ``daybook.workspace`` setting). No
machine-local temporary folder is used on a cluster, so executors on any host
read back what others wrote, and a lost executor's work is recomputed from lineage or
from the written table.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "daybook.workspace"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by the session.

    Where none is set, a session that runs in this process alone gets a
    temporary one of its own; on a cluster that is an error, since executors
    would not see each other's files.
    """
    for key in (WORKSPACE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    jdir = spark.sparkContext.getCheckpointDir()
    if jdir:
        return jdir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        spark.conf.set(WORKSPACE_CONF, tempfile.mkdtemp(prefix="daybook-"))
        return spark.conf.get(WORKSPACE_CONF)
    raise RuntimeError(
        "no shared folder configured: set spark.checkpoint.dir (or daybook.workspace)"
    )


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<shared>/daybook/<name>-<uuid>``."""
    return f"{shared_dir(spark)}/daybook/{name}-{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller itself created with
    :func:`run_folder` in the same run, once nothing reads it any more.

    Refuses any path outside the shared ``daybook`` scratch area.
    """
    scratch = f"{shared_dir(spark)}/daybook/"
    if not path.startswith(scratch) or "/" in path[len(scratch):]:
        raise ValueError(f"not a scratch folder of this library: {path}")
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/daybook/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably (``checkpoint``) in the shared folder.

    Used by iterative jobs so plans do not grow with each round and a lost
    executor does not force recomputing every earlier round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (checked through Hadoop's file system)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, in order; none where there is no such folder."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath)) if fs.exists(jpath) else []


def through_parquet(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder of the shared workspace and
    read it back.

    The result has a one-scan plan with size estimates taken from the files,
    so iterative jobs neither grow their plans nor their estimates, and a lost
    executor only means reading the files again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
