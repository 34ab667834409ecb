"""Scratch space in a session that nobody configured."""

import os
import subprocess
import sys

PLAIN_SESSION = """
from pyspark.sql import SparkSession
from qalens.session import fresh_path, materialize
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert materialize(spark.range(3)).count() == 3
assert fresh_path(spark, "a").rsplit("/", 1)[0] == fresh_path(spark, "b").rsplit("/", 1)[0]
print("done")
"""


def test_plain_local_session_has_scratch_space(tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    env = {k: v for k, v in env.items() if k not in ("PYSPARK_SUBMIT_ARGS", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    out = subprocess.run([sys.executable, "-c", PLAIN_SESSION], env=env, capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("done"), out.stderr[-2000:]
