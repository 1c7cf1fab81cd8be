"""Session helpers: a sensible local session and the shared scratch folder.

Jobs that cut lineage or stage files need a folder every executor can reach.
On a cluster that folder is the one named by ``spark.checkpoint.dir``; it is
read from the session and only created here when the session has none and runs
on this machine alone.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Settings a local session gets; a cluster keeps its own.
LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def local_session(cores: int | str = "*", app_name: str = "orderflow", **conf: str) -> SparkSession:
    """Build (or reuse) a local session with settings suited to small machines."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session, as the full URI Spark knows it by.

    Every executor must reach it, so a cluster has to name it in
    ``spark.checkpoint.dir``. Only a local master, whose executors share one
    disk, gets a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or _local_folder(sc.master))
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not (master == "local" or master.startswith("local[")):
        raise RuntimeError(
            f"spark.checkpoint.dir is not set, and master {master!r} runs executors that may not "
            "share this machine's disk. Set it to a folder that all executors can reach."
        )
    return tempfile.mkdtemp(prefix="orderflow-")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder for one run of one job."""
    return f"{shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once to the shared folder and continue from the files.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller created in this run.

    Only for folders made by :func:`scratch_path` in the same run; never for
    paths that came from an argument, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def folder_mover(spark: SparkSession, folder: str) -> Callable[[str, str], None]:
    """A function that puts a folder that this run wrote in the place of an empty one that it made.

    Both are in the file system of ``folder``, which is looked up once for any number of moves.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        old, new = path(source), path(target)
        fs.delete(new, False)  # fails if there is anything in it
        if not fs.rename(old, new):
            raise OSError(f"Could not move {source} to {target}.")

    return move
