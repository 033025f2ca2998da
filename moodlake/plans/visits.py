"""Visits: the same face followed over successive captures, to see how long people stay and how their mood changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.session import materialize
from moodlake.sources.tables import read_table

#: Captures at most so many seconds apart can show the same visitor.
MAX_SECONDS = 10


def meeting_places(boxes: DataFrame, seconds: int = MAX_SECONDS) -> tuple[DataFrame, DataFrame]:
    """The earlier and the later boxes of possible matches, each under the grid cells where they meet: ``span``, ``wl``, ``hl``, ``cx``, ``cy``.

    Matching boxes are at most twice as wide and high as each other, and each
    has the other's centre inside. So an earlier box is entered once, by its
    centre, in the grid for its size, and a later one in all cells it touches in
    the grids for sizes from half to twice its own. Time is cut into spans, of
    which a box can only match its own and the next. How often a box is entered
    thus depends on its shape alone, not on how many captures are near.
    """
    def level(side):
        return F.floor(F.log(4.0, side)).cast("int")

    def cell(place, size):
        return F.floor(F.col(place) / F.pow(F.lit(4.0), F.col(size) + 1))

    span = F.floor(F.col("time") / (seconds * 1_000_000))
    ends = boxes.withColumns({"right": F.col("left") + F.col("width"), "bottom": F.col("top") + F.col("height"),
                              "x": F.col("left") + F.col("width") / 2, "y": F.col("top") + F.col("height") / 2})
    first = (ends.withColumns({"wl": level(F.col("width")), "hl": level(F.col("height"))})
             .withColumns({"cx": cell("x", "wl"), "cy": cell("y", "hl"), "span": F.explode(F.array(span, span + 1))}))
    second = ends.withColumn("span", span)
    for size, side, start, end, at in (("wl", "width", "left", "right", "cx"), ("hl", "height", "top", "bottom", "cy")):
        second = second.withColumn(size, F.explode(F.sequence(level(F.col(side) / 2), level(F.col(side) * 2))))
        second = second.withColumn(at, F.explode(F.sequence(cell(start, size), cell(end, size))))
    keep = ["span", "wl", "hl", "cx", "cy", *boxes.columns]
    return first.select(keep), second.select(keep)


def box_matches(boxes: DataFrame, seconds: int = MAX_SECONDS) -> DataFrame:
    """Pairs ``a``, ``b`` of ``box`` ids whose boxes share half the area they cover together, at most ``seconds`` apart.

    ``boxes`` has ``box``, ``time`` (microseconds), ``left``, ``top``, ``width``
    and ``height``. The earlier boxes of one time and cell meet the later ones
    as a group, which keeps the faces of one second, however many a stuck clock
    gives it, from being compared with each other.
    """
    first, second = meeting_places(boxes, seconds)
    place = ["span", "wl", "hl", "cx", "cy"]
    groups = first.groupBy(*place, "time").agg(F.collect_list(F.struct("box", "left", "top", "width", "height")).alias("group"))
    later = (F.col("q.time") > F.col("g.time")) & (F.col("q.time") - F.col("g.time") <= seconds * 1_000_000)
    pairs = groups.alias("g").join(second.alias("q"), [F.col(f"g.{c}") == F.col(f"q.{c}") for c in place] + [later]).select(
        F.explode("group").alias("p"), F.struct("q.box", "q.left", "q.top", "q.width", "q.height").alias("q"))
    common = ("greatest(0, least(p.left + p.width, q.left + q.width) - greatest(p.left, q.left))"
              " * greatest(0, least(p.top + p.height, q.top + q.height) - greatest(p.top, q.top))")
    return pairs.where(f"3 * {common} >= p.width * p.height + q.width * q.height").select(F.col("p.box").alias("a"), F.col("q.box").alias("b"))


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links ``a``, ``b`` lead to, for every linked node.

    Each round hangs every node's neighbours on the smallest of them, first
    the larger neighbours and then the smaller ones, until all hang on a root.
    Long chains halve from round to round.
    """
    def hang(pairs: DataFrame, keep) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        return pairs.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))

    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both, "b > a").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = materialize(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        if after.exceptAll(links).isEmpty() and links.exceptAll(after).isEmpty():
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        links = after


def visitor_mood_change_report(faces: DataFrame, seconds: int = MAX_SECONDS) -> DataFrame:
    """One row per visit: first and last time seen, faces, and mean happiness at both times.

    Faces of successive captures belong to one visit when their boxes share at
    least half the area they cover together, directly or through other faces.
    Rows equal in capture time, box and attributes are one face (a response
    processed twice). A face that matches no other, or has no usable box, is a
    visit of its own.
    """
    box = F.col("faceRectangle")
    usable = F.coalesce((box["width"] >= 1) & (box["height"] >= 1) & box["left"].isNotNull() & box["top"].isNotNull(), F.lit(False))
    seen = (faces.where(F.col("snapshot_timestamp").isNotNull()).groupBy("snapshot_timestamp", "faceRectangle", "faceAttributes")
            .agg(F.min("faceId").alias("faceId"))
            .select("faceId", "snapshot_timestamp", "faceRectangle", F.col("faceAttributes.emotion.happiness").alias("happiness")))
    seen = materialize(seen)
    boxes = materialize(seen.where(usable).groupBy("snapshot_timestamp", "faceRectangle").agg(F.min("faceId").alias("box")))
    groups = linked_groups(box_matches(boxes.select(
        "box", F.unix_micros("snapshot_timestamp").alias("time"), "faceRectangle.*"), seconds))
    found = boxes.join(groups, boxes.box == groups.node).select("snapshot_timestamp", "faceRectangle", "root")
    visits = seen.join(found, ["snapshot_timestamp", "faceRectangle"], "left").withColumn("visit_id", F.coalesce("root", "faceId"))
    moments = visits.groupBy("visit_id", "snapshot_timestamp").agg(
        F.count(F.lit(1)).alias("faces"), F.struct(F.avg("happiness").alias("mean")).alias("happiness"))
    return moments.groupBy("visit_id").agg(
        F.min("snapshot_timestamp").alias("first_seen"), F.max("snapshot_timestamp").alias("last_seen"), F.sum("faces").alias("faces"),
        F.min_by("happiness", "snapshot_timestamp")["mean"].alias("first_happiness"),
        F.max_by("happiness", "snapshot_timestamp")["mean"].alias("last_happiness"))


def visitor_mood_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each visitor stays and how their happiness changes meanwhile."""
    return visitor_mood_change_report(read_table(spark, data_dir, "face_detections"))


VISITOR_MOOD_CHANGE_SQL = """
WITH RECURSIVE f AS (
  SELECT min(faceId) AS id, snapshot_timestamp AS t, faceRectangle AS r, faceAttributes.emotion.happiness AS h
  FROM face_detections WHERE snapshot_timestamp IS NOT NULL GROUP BY snapshot_timestamp, faceRectangle, faceAttributes),
b AS (SELECT id, t, r."left" AS x, r.top AS y, r.width AS w, r.height AS v FROM f WHERE r.width >= 1 AND r.height >= 1),
p AS (SELECT p.id AS a, q.id AS b,
             greatest(0, least(p.x + p.w, q.x + q.w) - greatest(p.x, q.x))
             * greatest(0, least(p.y + p.v, q.y + q.v) - greatest(p.y, q.y)) AS common, p.w * p.v + q.w * q.v AS areas
      FROM b p JOIN b q ON q.t > p.t AND q.t <= p.t + INTERVAL 10 SECOND),
m AS (SELECT a, b FROM p WHERE common >= 0.5 * (areas - common) UNION SELECT b, a FROM p WHERE common >= 0.5 * (areas - common)),
reach(a, b) AS (SELECT id, id FROM f UNION SELECT reach.a, m.b FROM reach JOIN m ON reach.b = m.a),
g AS (SELECT a AS id, min(b) AS visit_id FROM reach GROUP BY a),
v AS (SELECT visit_id, t, h, min(t) OVER (PARTITION BY visit_id) AS t0, max(t) OVER (PARTITION BY visit_id) AS t1 FROM f JOIN g USING (id))
SELECT visit_id, t0 AT TIME ZONE 'UTC' AS first_seen, t1 AT TIME ZONE 'UTC' AS last_seen, count(*) AS faces,
       avg(h) FILTER (WHERE t = t0) AS first_happiness, avg(h) FILTER (WHERE t = t1) AS last_happiness
FROM v GROUP BY visit_id, t0, t1
"""
