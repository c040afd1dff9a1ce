"""Where streaming jobs keep checkpoints and tables.

Checkpoints and store tables must live on storage every executor and a
restarted driver can reach, so the root is the cluster's
``spark.checkpoint.dir``. Only a local session without one gets a fresh
temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (created for local sessions only)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="roadwatch-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return posixpath.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage ``path`` names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path):
        return []
    return [found.getPath().getName() for found in files.listStatus(hadoop_path) if found.isDirectory()]


def claim_number(spark: SparkSession, folder: str) -> int:
    """A number greater than any claimed in ``folder`` before; of several claimants, each gets its own."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    parent = hadoop.Path(folder)
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(parent)
    number = max((int(found.getPath().getName()) for found in files.listStatus(parent)), default=0) + 1
    while not files.createNewFile(hadoop.Path(parent, str(number))):
        number += 1
    return number
