"""Session-level helpers: the shared folder for written stages and commit markers.

Intermediate and published tables live under the folder the cluster names in
``spark.checkpoint.dir``; a machine-local temporary folder would vanish with an
executor.  Stages are written to a fresh attempt folder and then committed by a
small marker file, so a job stopped half-way can resume at the first
uncommitted stage without deleting anything a previous run left behind.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    A session that runs in one process on this machine may leave it unset and gets a new
    temporary folder; on a cluster, where executors could not see such a folder, that is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their stages")
        path = tempfile.mkdtemp(prefix="streetwise-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` under the shared folder, unique per call."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def fingerprint(spark: SparkSession, folder: str) -> str:
    """A digest of the names, sizes and times of the files below ``folder``, which changes when they do."""
    fs, hpath = _fs(spark, folder)
    files, seen = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        seen.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode("utf-8")).hexdigest()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _latest_commit(spark: SparkSession, path: str) -> str | None:
    """Name of the attempt folder recorded by the newest commit file below ``path``."""
    fs, hpath = _fs(spark, f"{path}/_commits")
    if not fs.exists(hpath):
        return None
    names = sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))
    names = [n for n in names if not n.startswith(".") and not n.endswith(".tmp")]
    if not names:
        return None
    return names[-1].split("@", 1)[1]


def commit_attempt(spark: SparkSession, path: str, attempt: str) -> None:
    """Record ``attempt`` as the current contents of ``path``.

    Commit files are only ever added: each is written under a temporary name
    and renamed into place, and the newest name wins.  Nothing is overwritten
    or deleted, so a reader never sees a half-published table.
    """
    jvm = spark.sparkContext._jvm
    stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}@{attempt}"
    fs, final = _fs(spark, f"{path}/_commits/{stamp}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/.{stamp}.tmp")
    fs.create(tmp, False).close()
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not commit {path}")


def committed_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The committed parquet table at ``path``, or None if no attempt was committed."""
    attempt = _latest_commit(spark, path)
    if attempt is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/{attempt}")


def committed_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the committed attempt at ``path``, or None."""
    attempt = _latest_commit(spark, path)
    return None if attempt is None else f"{path}/{attempt}"


def write_committed(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new attempt folder below ``path`` and commit it."""
    spark = df.sparkSession
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{attempt}")
    commit_attempt(spark, path, attempt)


def stage(spark: SparkSession, path: str, build, schema=None) -> DataFrame:
    """Return the committed table at ``path``; build, write and commit it first if missing.

    Reading the written table back cuts the lineage, so later stages plan
    against a parquet scan instead of re-running everything before them.
    """
    done = committed_table(spark, path, schema)
    if done is not None:
        return done
    write_committed(build(), path)
    return committed_table(spark, path, schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Iterative jobs call this once per round so their plans do not grow with the
    number of rounds.  The data survives the loss of any executor.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession) + "/rdd-checkpoints")
    return df.checkpoint(eager=True)


def batch_folders(spark: SparkSession, folder: str, prefix: str = "batch-") -> list[str]:
    """Names of the per-batch subfolders of ``folder``, sorted."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(path) if str(s.getPath().getName()).startswith(prefix))


def union_committed(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed per-batch tables below ``folder`` as one frame."""
    frames = [committed_table(spark, f"{folder}/{b}", schema) for b in batch_folders(spark, folder)]
    frames = [f for f in frames if f is not None]
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
