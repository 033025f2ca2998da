import os
import subprocess
import sys

from support import data_dir

JOB = """
import sys
from moodlake.session import build_session
from moodlake.plans.ingest_jobs import face_flatten_stream
from moodlake.plans.landing_reports import grayscale_frames
spark = build_session("plain", master="local[2]", shuffle_partitions=2)
print("rows", face_flatten_stream(spark, sys.argv[1]).count() > 0, grayscale_frames(spark, sys.argv[1]).count() > 0)
"""


def test_jobs_run_without_a_configured_checkpoint_folder(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", JOB, data_dir("sf0.001")], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert "rows True True" in done.stdout, done.stderr[-2000:]
