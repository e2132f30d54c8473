"""Running a piece of code on Spark where Python workers can't import the package."""

import os
import subprocess
import sys

START = """
import sys
sys.path.append({root!r})
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir({folder!r})

def without_package(batches):
    import importlib.util

    assert importlib.util.find_spec("spanscope") is None
    yield from batches

assert spark.range(1).mapInArrow(without_package, "id long").count() == 1
"""


def run_elsewhere(folder, code: str) -> None:
    """Run ``code``, which finds a session as spark, in ``folder`` with the package known to this process alone."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = folder / "job.py"
    script.write_text(START.format(root=root, folder=str(folder / "checkpoints")) + code)
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(script)], cwd=folder, env=env, capture_output=True, text=True, timeout=600, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
