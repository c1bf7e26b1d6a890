"""Shared storage locations for checkpoints, state and written tables.

Jobs that cut lineage, keep streaming state or write intermediate tables put
them under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). Only a local-mode session without that setting gets
a private temporary folder, which is then registered with the session.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context."""
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getConf().get(_CONF_KEY, None)
    if not root:
        current = sc._jsc.sc().getCheckpointDir()
        if current.isDefined():
            root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running this job"
            )
        root = tempfile.mkdtemp(prefix="payscope-checkpoints-")
        spark.conf.set(_CONF_KEY, root)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, "payscope", f"{purpose}-{uuid.uuid4().hex[:12]}")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, such as a table stored in several part files."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def table_state(spark: SparkSession, path: str) -> str:
    """Size, number of files and last change of a stored table, as a text that changes with it."""
    fs, hpath = _fs_and_path(spark, path)
    summary, changed = fs.getContentSummary(hpath), fs.getFileStatus(hpath).getModificationTime()
    return f"{summary.getLength()}-{summary.getFileCount()}-{changed}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(m.group(1)) for m in map(_VERSION_DIR.match, list_names(spark, store)) if m)


def new_version(spark: SparkSession, store: str) -> str:
    """A new folder for the next version of what ``store`` holds; replaced and unfinished ones stay."""
    return f"{store}/version={max(_versions(spark, store), default=0) + 1}"


def newest_version(spark: SparkSession, store: str, last: str = "_SUCCESS") -> str | None:
    """The newest finished version folder: ``last`` is the file in it that is written last."""
    for n in reversed(_versions(spark, store)):
        if path_exists(spark, f"{store}/version={n}/{last}"):
            return f"{store}/version={n}"
    return None


def finished_batches(spark: SparkSession, store: str) -> dict[int, str]:
    """The newest finished version folder of every ``batch=N`` folder under ``store``, by N."""
    fs, done = _fs_and_path(spark, f"{store}/batch=*/version=*/_SUCCESS")
    newest: dict[int, int] = {}
    for status in fs.globStatus(done) or []:
        version = status.getPath().getParent()
        batch, number = (int(x.getName().split("=", 1)[1]) for x in (version.getParent(), version))
        newest[batch] = max(number, newest.get(batch, 0))
    return {batch: f"{store}/batch={batch}/version={number}" for batch, number in sorted(newest.items())}


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting) on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
