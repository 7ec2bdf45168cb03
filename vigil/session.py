"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # streaming state (dedupe keys, open hourly windows) lives in RocksDB on
    # local disk instead of executor heap, so large state does not OOM
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app: str = "vigil", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the operators assume.

    Adaptive execution is on so join strategies and partition counts are
    re-planned from runtime sizes, and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written stages, tables and stream checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). A single-machine session that names none gets a new folder
    of its own; on a cluster a missing setting is an error, since a folder
    of one machine would hide its files from the other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^]]*\])?", master):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs that persist state")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vigil-shared-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def work_path(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder below the shared directory for one job and input.

    The same job over the same input always maps to the same folder, which
    is what lets a restarted job find its earlier output and checkpoints.
    """
    digest = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "vigil", job, digest)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the storage it names (local, HDFS, object store)."""
    p, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """A digest of every file below a dataset folder (relative path, size,
    modification time). Stages written from the folder are stored under it,
    so changed inputs never reuse stale stages."""
    p, fs = _hadoop_fs(spark, root)
    base = p.toString().rstrip("/")
    entries = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()[len(base):]}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


_CODE_DIGEST: str | None = None


def code_digest() -> str:
    """Digest of this package's source files: written stages are keyed by it,
    so a changed pipeline never reads stages written by another version."""
    global _CODE_DIGEST
    if _CODE_DIGEST is None:
        root = os.path.dirname(os.path.abspath(__file__))
        h = hashlib.sha1()
        for dirpath, _, files in sorted(os.walk(root)):
            for name in sorted(f for f in files if f.endswith(".py")):
                path = os.path.join(dirpath, name)
                h.update(os.path.relpath(path, root).encode())
                with open(path, "rb") as fh:
                    h.update(fh.read())
        _CODE_DIGEST = h.hexdigest()[:12]
    return _CODE_DIGEST
