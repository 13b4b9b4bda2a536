"""Session settings the jobs depend on, and the shared work folder.

All timestamps are UTC. Jobs that write intermediate or final tables put them under
the shared folder the cluster names in ``spark.checkpoint.dir``; only a local-mode
session without that setting gets a private folder (as in tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Bytes of compressed input files for each task that sorts or hashes their rows. A message
#: takes some 15 of them, and in such a task about 50 times as much.
TASK_INPUT = 2 << 20


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: the session time zone is UTC (days and clock
    labels are defined in UTC) and a checkpoint folder is known."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)


def allow_repeated_names(spark: SparkSession) -> None:
    """Parse JSON objects that have a name twice; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a private folder is created and registered as the checkpoint folder.
    A cluster session without the setting is an error: a machine-local folder would
    not be visible to the executors.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tickwise-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def deal_out(df: DataFrame, *key: str) -> DataFrame:
    """Rows dealt out by ``key`` to as many tasks as ``spark.sql.shuffle.partitions`` says, or
    to more if the files they come from are large (see ``TASK_INPUT``).

    Spark joins the small partitions of other shuffles into fewer tasks. Their size is that of
    compressed rows, so a task that sorts or hashes its rows can need many times as much
    memory, and the more the larger the table is. With a number, partitions stay as they are.
    As the number follows the files' size, a task's memory doesn't grow with the table.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(tasks, -(-_input_size(df) // TASK_INPUT)), *key)


def _input_size(df: DataFrame) -> int:
    """Bytes of the files that ``df`` is read from; 0 if it isn't read from files."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    places = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    return sum(place.getFileSystem(conf).getFileStatus(place).getLen() for place in places)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def newest_part(spark: SparkSession, path: str, name: str) -> int | None:
    """The largest number among the folders ``name=<number>`` in ``path``, if there is one."""
    if not path_exists(spark, path):
        return None
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    names = [item.getPath().getName() for item in found]
    return max((int(n.removeprefix(f"{name}=")) for n in names if n.startswith(f"{name}=")), default=None)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written in this run, if it is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` worked out once, written to a fresh folder of the job ``name`` and read from there.

    For rows that many steps read, each only some of their columns.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
