"""Where a pipeline keeps its staging, ledger, warehouse and scratch tables.

All state lives under one root folder.  Jobs take it as an argument; the
query entry points derive it from the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for reliable intermediate data.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a local-mode session without one, a fresh private folder is made and
    registered, which is what tests and single-machine runs need.  A cluster
    session must name the folder itself: a machine-local temporary folder is
    not visible to executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="studyflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder under the shared root and read it back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    """Folder layout of one pipeline instance."""

    root: str

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def warehouse(self, name: str = "main") -> str:
        return f"{self.root}/warehouse/{name}"

    def scratch(self) -> str:
        """A fresh folder for intermediate tables of one job."""
        return f"{self.root}/scratch/{uuid.uuid4().hex}"

    @staticmethod
    def for_inputs(spark: SparkSession, input_dir: str, purpose: str = "pipeline") -> "Workspace":
        """The workspace that belongs to one input folder, under the shared root."""
        key = hashlib.sha1(os.path.abspath(input_dir).encode()).hexdigest()[:16]
        return Workspace(f"{shared_root(spark)}/studyflow/{purpose}-{key}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears whole or not at all; fails if it is there already."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hidden = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f".{uuid.uuid4().hex}")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hidden, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(hpath) or not fs.rename(hidden, hpath):
        raise FileExistsError(path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
