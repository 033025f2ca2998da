"""Run one job from the command line (or ``spark-submit``) and save or show its result.

    python -m moodlake.cli moodlake.plans.face_reports:hourly_mood_share /data/tables --out /data/reports/mood
    spark-submit --py-files moodlake.zip -m moodlake.cli ... (or a driver script calling main())

The job is named by ``module:function``; the function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import importlib

from moodlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodlake", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module:function taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="save the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="overwrite", help="save mode (default overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)

    module, _, name = args.job.partition(":")
    job = getattr(importlib.import_module(module), name)
    spark = build_session(f"moodlake {name}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
