"""Files that tasks write and read themselves, in folders that all machines share."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from bondflow.session import run_dir


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI as Spark writes it, and the path within it.

    Spark names S3 by its connectors, ``s3a`` or ``s3n``.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "file:///", uri)))


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a full URI. One without a scheme lies on the cluster's default file system, as
    everywhere in Spark, not on each machine's own disk."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return found.makeQualified(system.getUri(), system.getWorkingDirectory()).toString()


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh shared folder, and read back from there.

    What follows survives the loss of executors without computing ``df`` again.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
