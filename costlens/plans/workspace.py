"""Where jobs keep the tables and files they write.

Jobs that write (loads, snapshots, exports, incremental merges, streams) put
their output under a shared folder: ``spark.costlens.workDir`` when set,
otherwise the session's checkpoint folder (``spark.checkpoint.dir``), which on
a cluster names storage every executor can reach.  Only a local-mode session
without either setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "spark.costlens.workDir"


def shared_dir(spark: SparkSession) -> str:
    base = spark.conf.get(WORK_DIR_CONF, None)
    if base:
        return base.rstrip("/")
    sc = spark.sparkContext
    # the folder that is set, not the session's own below it: state must outlive the session
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="costlens-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"set {WORK_DIR_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when only
    the setting is given, or a fresh local folder for a local-mode session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="costlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder of one job over one source; the same source always maps to the same folder."""
    key = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/costlens/{job}/{key}"


def run_label() -> str:
    """A label unique to this run, for versions that must not exist yet."""
    return uuid.uuid4().hex[:12]
