"""Visits against the SQL that compares all faces, and on boxes drawn at random."""

import os
import random

import pytest

from moodlake.plans import visits
from support import check_against_sql, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_visits_match_sql(spark, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    check_against_sql(visits.visitor_mood_change(spark, path), visits.VISITOR_MOOD_CHANGE_SQL, path)


def test_matches_and_groups_equal_brute_force(spark):
    rng = random.Random(5)
    boxes = [(f"{i:04d}", rng.choice([0, 0, 3, 9, 10, 13, 19, 20, 31]) * 1_000_000 + rng.choice([0, 1]), rng.randint(-5, 60), rng.randint(0, 60),
              rng.randint(1, 70), rng.randint(1, 70)) for i in range(500)]

    def matches(p, q):
        common = max(0, min(p[2] + p[4], q[2] + q[4]) - max(p[2], q[2])) * max(0, min(p[3] + p[5], q[3] + q[5]) - max(p[3], q[3]))
        return 0 < q[1] - p[1] <= 10_000_000 and 2 * common >= p[4] * p[5] + q[4] * q[5] - common

    expected = sorted((p[0], q[0]) for p in boxes for q in boxes if matches(p, q))
    frame = spark.createDataFrame(boxes, "box string, time long, left long, top long, width long, height long")
    assert sorted(map(tuple, visits.box_matches(frame).collect())) == expected


def test_a_busy_time_enters_no_box_more_often(spark):
    # Boxes made up for the test: the same ones with every capture alone, and with all of them seconds apart.
    def entered(gap):
        boxes = [(f"{i:04d}", i * gap * 1_000_000, i * 37 % 900, i * 53 % 700, 20 + i % 90, 20 + i % 80) for i in range(400)]
        frame = spark.createDataFrame(boxes, "box string, time long, left long, top long, width long, height long")
        return [side.count() for side in visits.meeting_places(frame)]

    assert entered(60) == entered(1) and sum(entered(1)) < 20 * 400


def test_groups_of_chains_and_stars(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    random.Random(1).shuffle(chain)
    links = chain + [("z", f"s{i}") for i in range(9)] + [("x", "x"), ("s0", "z")]
    roots = {r.node: r.root for r in visits.linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert roots == {f"c{i:03d}": "c000" for i in range(61)} | {f"s{i}": "s0" for i in range(9)} | {"z": "s0"}
    assert visits.linked_groups(spark.createDataFrame([], "a string, b string")).isEmpty()
