"""Session settings and shared storage locations.

Every job that writes (stores, indexes, exports, stream checkpoints) writes
under one shared base folder.  On a cluster that folder is the one named by
``spark.checkpoint.dir``, which every executor can reach; the library never
falls back to a machine-local folder there.  Only a local-mode session without
that setting (a laptop or a test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Run-time options the jobs rely on.  Times are UTC everywhere; AQE coalesces
# small shuffle partitions and splits skewed ones (the hot product and the hot
# customer hold a large share of all rows).  A folder tree is listed by one
# job from the first level that branches, in few tasks: a job for every hour's
# folder, with a task for each landed file, takes longer and sends the driver more
# than the list itself.  Landed files are small, and opening one takes no longer than
# parsing a few hundred KB, so a task reads dozens of them.  Partition overwrite
# behaviour is set on each write rather than for the whole session.
RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time options above to a session supplied by the caller."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def base_dir(spark: SparkSession) -> str:
    """The shared folder for stores, outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is created and set as
    the checkpoint folder; on a cluster an unset value is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="orderyard-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared base, one per call."""
    return f"{base_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, table: str) -> str:
    """Location of one of the given Parquet tables inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str):
    """Read one of the given Parquet tables."""
    return spark.read.parquet(table_path(data_dir, table))
