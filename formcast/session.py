"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins and partition counts from measured
    # shuffle sizes: small sides become broadcasts only after their size is
    # known, skewed partitions are split, tiny partitions are coalesced.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streams that remember every request keep their state on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution with its skew and coalescing rules, and stream state on disk.

    Jobs do not change session settings themselves; call this once on a
    session whose settings differ.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, streaming checkpoints and models below
    it, so on a cluster it must be on storage every executor can reach (for
    example HDFS or an object store); the library refuses to invent one
    there.  In local mode, where the driver's disk is the only disk, an
    unset folder is replaced by a private folder of this process.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach before running jobs"
            )
        root = tempfile.mkdtemp(prefix="formcast-checkpoint-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/formcast/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, key: str) -> str:
    """A stable folder below the checkpoint root, shared by runs with ``key``."""
    return f"{checkpoint_root(spark)}/formcast/{job}/{key}"
