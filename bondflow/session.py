"""Session helpers: the shared work folder and lineage cuts.

Jobs that persist intermediate or output tables write them under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be a
shared file system; we never fall back to a machine-local folder there. Only a
local-mode session without the setting (as in tests) gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and job outputs: ``spark.checkpoint.dir``, else the folder set
    with ``SparkContext.setCheckpointDir``. A local-mode session with neither gets a fresh
    scratch folder; on a cluster the setting is required."""
    path = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running bondflow jobs on a cluster"
            )
        path = tempfile.mkdtemp(prefix="bondflow-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["shared_dir", "run_dir", "cut_lineage", "path_exists"]
