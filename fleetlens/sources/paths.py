"""Where the library writes: a fresh folder under the session's checkpoint folder.

Jobs that must persist a table (typed stops, rejects, models, stream state)
write below ``spark.checkpoint.dir``, the folder a cluster shares between the
driver and all executors. Each run takes a new sub-folder, so nothing that
already exists is ever overwritten or removed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session in local mode that names none gets a new temporary folder as its
    checkpoint folder, so later jobs use the same one. Any other
    session must name one: a cluster job needs a folder every executor can
    reach, and a machine-local default would silently break it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # The setting itself can't be changed once the session runs.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that the driver and all executors share"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path below the work root for one job's output."""
    return f"{work_root(spark)}/fleetlens/{name}-{uuid.uuid4().hex}"
