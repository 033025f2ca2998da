import re

from support import data_dir

from moodlake.plans import audio_reports as ar
from moodlake.plans import face_reports as fr
from moodlake.plans import landing_reports as lr


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df):
    return re.findall(r"ReadSchema: (struct<[^\n]*)", _plan(df))


def test_face_reports_read_only_needed_leaves(spark):
    d = data_dir("sf0.01")
    schema = " ".join(_read_schemas(fr.hourly_mood_share(spark, d)))
    assert "happiness" in schema and "sadness" in schema
    for unused in ("smile", "faceRectangle", "anger", "facialHair", "api_response_timestamp"):
        assert unused not in schema


def test_top_k_is_take_ordered(spark):
    d = data_dir("sf0.01")
    assert "TakeOrderedAndProject" in _plan(fr.latest_faces_latency(spark, d))
    assert "TakeOrderedAndProject" in _plan(fr.busiest_captures(spark, d))


def test_cleanup_joins_are_equi_joins(spark):
    d = data_dir("sf0.01")
    for df in (lr.source_cleanup_report(spark, d), lr.source_cleanup_contains(spark, d),
               lr.landing_backlog_age(spark, d), lr.archive_coverage_by_hour(spark, d)):
        plan = _plan(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_bytes_are_not_read_when_not_needed(spark):
    d = data_dir("sf0.01")
    for df in (lr.object_name_epoch(spark, d), lr.source_cleanup_report(spark, d),
               ar.audio_hour_inventory(spark, d), ar.audio_path_partitions(spark, d)):
        for schema in _read_schemas(df):
            assert "content" not in schema


def test_filters_reach_the_scan(spark):
    d = data_dir("sf0.01")
    plan = _plan(fr.late_face_rows(spark, d))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(snapshot_timestamp\)", plan)


def test_key_reports_join_after_deduplicating(spark):
    d = data_dir("sf0.01")
    for df in (lr.source_cleanup_report(spark, d), lr.source_cleanup_contains(spark, d),
               lr.landing_backlog_age(spark, d)):
        plan = re.sub(r"#\d+L?", "", _plan(df))
        assert "LeftSemi" not in plan and "LeftAnti" not in plan
        join_at = min(i for i, line in enumerate(plan.split("\n")) if "Join" in line)
        agg_at = [i for i, line in enumerate(plan.split("\n")) if "HashAggregate(keys=[object_key]" in line]
        assert any(i > join_at for i in agg_at)
