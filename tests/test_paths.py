"""Where jobs write when the session names no shared folder."""

from __future__ import annotations

import os
import subprocess
import sys

JOB = """
from pyspark.sql import SparkSession
from fleetlens.sources.paths import fresh_dir

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
first, second = fresh_dir(spark, "rows"), fresh_dir(spark, "rows")
assert first != second and first.rpartition("/")[0] == second.rpartition("/")[0]
spark.range(3).write.parquet(first)
print("rows:", spark.read.parquet(first).count())
"""


def test_local_session_without_checkpoint_folder(tmp_path):
    # An empty settings folder, as this machine's own may name a checkpoint folder.
    own = {k: v for k, v in os.environ.items() if not k.startswith(("PYSPARK_GATEWAY", "SPARK_"))}
    paths = os.pathsep.join([os.getcwd(), *sys.path])
    run = subprocess.run([sys.executable, "-c", JOB], env=own | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": paths}, capture_output=True, text=True)
    assert "rows: 3" in run.stdout, run.stderr
