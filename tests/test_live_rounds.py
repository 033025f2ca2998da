"""Live round totals equal the batch report after each restart, also when files are listed again or land late."""

import os

import pytest
from pyspark.sql import functions as F
from support import assert_same_rows, check_against_sql, data_dir

from moodlake.plans import ingest_jobs, landing_reports
from moodlake.sources.tables import read_table, stream_parquet
from moodlake.streaming import rounds


def test_totals_over_restarts(spark, tmp_path, monkeypatch):
    uploads = read_table(spark, data_dir("sf0.001"), "frame_uploads")
    landing, table, progress = (str(tmp_path / n) for n in ("landing", "rounds", "progress"))

    def run():
        rounds.ingest_rounds_stream(stream_parquet(spark, landing, uploads.schema), table, progress)

    write = rounds.write_batch_once
    for part in range(3):
        # Each part mixes rounds of all times and lists some files of the part before again.
        some = uploads.where(F.pmod(F.xxhash64("path"), F.lit(4)).isin(part, part + 1))
        some.coalesce(1).write.mode("append").parquet(landing)
        if part == 1:
            def stop(*args):
                write(*args)
                raise RuntimeError("stopped after writing")

            monkeypatch.setattr(rounds, "write_batch_once", stop)
            with pytest.raises(Exception, match="stopped after writing"):
                run()
            monkeypatch.setattr(rounds, "write_batch_once", write)
        run()
        expected = landing_reports.ingest_rounds_progress_report(spark.read.parquet(landing))
        assert_same_rows(rounds.read_round_totals(spark, table).collect(), expected.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_live_rounds_match_sql(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    check_against_sql(ingest_jobs.live_ingest_rounds(spark, path), landing_reports.INGEST_ROUNDS_PROGRESS_SQL, path)
