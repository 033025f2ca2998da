from support import data_dir

from moodlake.cli import main


def test_cli_saves_a_job_result(spark, tmp_path):
    out = str(tmp_path / "mood")
    main(["moodlake.plans.face_reports:hourly_mood_share", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_workers_import_the_shipped_package(tmp_path):
    import os
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = str(tmp_path / "grey")
    code = ("import sys; sys.path.insert(0, %r); from moodlake.cli import main; "
            "main(['moodlake.plans.landing_reports:grayscale_frames', %r, '--out', %r, '--master', 'local[2]'])"
            % (root, data_dir("sf0.001"), out))
    done = subprocess.run([sys.executable, "-c", code], cwd=str(tmp_path), env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
