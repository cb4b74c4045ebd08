import os
import subprocess
import sys
from pathlib import Path

USE = """
from marquee.session import build_session, checkpoint_root
spark = build_session("local[1]")
first = checkpoint_root(spark)
assert spark.range(3).checkpoint().count() == 3
print("same folder", first.removeprefix("file:") in checkpoint_root(spark))
"""


def test_a_local_session_finds_its_own_checkpoint_folder(work_dir):
    # An empty settings folder leaves spark.checkpoint.dir unset.
    run = subprocess.run([sys.executable, "-c", USE], cwd=Path(__file__).parents[1], env=os.environ | {"SPARK_CONF_DIR": work_dir},
                         capture_output=True, text=True)
    assert "same folder True" in run.stdout, run.stderr[-2000:]
