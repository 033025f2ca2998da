import json
import math

import pytest
from support import data_dir, duckdb_rows, normalize

from moodlake.plans import face_reports as fr

EXACT_HOURLY_DISTINCT = """
SELECT date_trunc('hour', api_response_timestamp AT TIME ZONE 'UTC') AS hour, count(DISTINCT faceId) AS n
FROM face_detections GROUP BY 1
"""

AGES_BY_GENDER = """
SELECT faceAttributes.gender AS gender, list(faceAttributes.age ORDER BY faceAttributes.age) AS ages
FROM (SELECT DISTINCT ON (faceId) * FROM face_detections) f
WHERE faceAttributes.age IS NOT NULL GROUP BY 1
"""

LAGS_BY_DAY = """
WITH c AS (SELECT DISTINCT snapshot_timestamp, api_response_timestamp FROM face_detections
           WHERE snapshot_timestamp IS NOT NULL),
l AS (SELECT CAST(snapshot_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
             date_sub('second', snapshot_timestamp, api_response_timestamp) AS lag FROM c)
SELECT day, list(lag ORDER BY lag) AS lags FROM l GROUP BY day
"""


def _rank_ok(values, got, q):
    """``got`` is a value of ``values`` whose rank is within 1% of the exact q-quantile's rank."""
    n = len(values)
    exact_rank = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_faces_per_hour_within_tolerance(spark, folder):
    d = data_dir(folder)
    exact = {r[0]: r[1] for r in normalize(duckdb_rows(EXACT_HOURLY_DISTINCT, d)[1])}
    got = {r.hour: r.approx_faces for r in fr.distinct_faces_per_hour_approx(spark, d).collect()}
    assert set(got) == set(exact)
    for hour, n in exact.items():
        if n <= 2:
            assert got[hour] == n
        else:
            assert abs(got[hour] - n) <= 0.05 * n and got[hour] >= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_age_quantiles_within_rank_tolerance(spark, folder):
    d = data_dir(folder)
    exact = {r[0]: r[1] for r in duckdb_rows(AGES_BY_GENDER, d)[1]}
    got = fr.age_quantiles_by_gender(spark, d).collect()
    assert {r.gender for r in got} == set(exact)
    for r in got:
        ages = exact[r.gender]
        assert r.faces == len(ages)
        assert _rank_ok(ages, r.age_p50, 0.5) and _rank_ok(ages, r.age_p90, 0.9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latency_percentiles_within_rank_tolerance(spark, folder):
    d = data_dir(folder)
    exact = {r[0]: r[1] for r in duckdb_rows(LAGS_BY_DAY, d)[1]}
    got = fr.response_latency_percentiles(spark, d).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        lags = exact[r.day]
        assert r.calls == len(lags)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(lags, v, q)


def _canon(x):
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, list):
        return [_canon(v) for v in x]
    if isinstance(x, dict):
        return {k: _canon(v) for k, v in x.items()}
    return x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_faces_to_json_parsed_values(spark, folder):
    d = data_dir(folder)
    _, expected = duckdb_rows(fr.FACES_TO_JSON_SQL, d)
    want = {k: (n, _canon(json.loads(j))) for k, n, j in expected}
    got = {r.capture_key: (r.faces, _canon(json.loads(bytes(r.json).decode("utf-8"))))
           for r in fr.faces_to_json(spark, d).collect()}
    assert got == want
