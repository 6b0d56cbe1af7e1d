"""Session-level settings the jobs read: checkpoint folder and broadcast bounds.

Jobs never change the caller's session tuning. They only read:

* ``spark.checkpoint.dir`` - the shared folder for checkpoints and written tables.
  On a cluster it must name shared storage. In local mode, when it is unset, a
  fresh temporary folder is used so that tests and notebooks work out of the box.
* ``pacekit.broadcast.maxRows`` - the largest lookup table (in rows) that an
  attach may broadcast. Larger lookups are joined with a shuffle instead.
* ``pacekit.broadcast.maxBytes`` - the same bound on the lookup's contents in bytes.
* ``pacekit.hotGroupRows`` - groups with more rows than this are *hot*: ranks
  within them are computed from value counts instead of a window over their
  rows, so no task has to sort a hot group.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

BROADCAST_MAX_ROWS_KEY = "pacekit.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES_KEY = "pacekit.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024
HOT_GROUP_ROWS_KEY = "pacekit.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure RDD checkpoints go there."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on the cluster's distributed file system)"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pacekit-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, kind: str, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run's output."""
    return f"{checkpoint_root(spark)}/pacekit/{kind}/{name}/{uuid.uuid4().hex}"


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_KEY, str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_BYTES_KEY, str(DEFAULT_BROADCAST_MAX_BYTES)))


def hot_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_ROWS_KEY, str(DEFAULT_HOT_GROUP_ROWS)))
