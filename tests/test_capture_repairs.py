import pytest
from support import check_against_sql, data_dir

from moodlake.plans import capture_repairs as repairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(repairs.archive_repair, repairs.ARCHIVE_REPAIR_SQL),
                                      (repairs.capture_clock_repair, repairs.CAPTURE_CLOCK_REPAIR_SQL)])
def test_repairs_match_sql(spark, folder, job, sql):
    check_against_sql(job(spark, data_dir(folder)), sql, data_dir(folder))


def test_repairing_a_repaired_archive_changes_nothing(spark):
    uploads = spark.read.parquet(f"{data_dir('sf0.001')}/frame_uploads.parquet")
    once = repairs.archive_repair(spark, data_dir("sf0.001"))
    again = repairs.repaired_archive(once.drop("origin"), uploads)
    assert again.where("origin = 'added'").count() == 0
    assert once.drop("origin").exceptAll(again.drop("origin")).count() == 0 == again.count() - once.count()
