"""Reports over the nested face table (one row per detected face).

Each public report takes ``(spark, data_dir)`` and reads ``face_detections``
from ``data_dir``; the ``*_report`` functions take DataFrames so the same
logic runs over any face table. Where a report has an exact answer, a DuckDB
statement beside it (``*_SQL``) states that answer over the same table and
serves as its test.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.functions.faces import (age_band, attribute_columns, dominant_emotion,
                                      leading_emotion)
from moodlake.functions.paths import KEY_BARE, KEY_GREY, KEY_IMAGE, KEY_JSON, key_for
from moodlake.functions.timefns import epoch_seconds, utc_date, utc_hour, whole_seconds
from moodlake.operators.faces import capture_moods, distinct_capture_faces, distinct_faces, mood_leaves, with_mood
from moodlake.schemas import EMOTIONS
from moodlake.session import materialize, ship_package
from moodlake.sources.tables import read_table

FACES = "face_detections"

# Shared DuckDB fragments: distinct faces, the happy test and UTC conversions.
_DISTINCT_FACES_SQL = "SELECT DISTINCT ON (faceId) * FROM face_detections"
_HAPPY_SQL = ("coalesce(faceAttributes.emotion.happiness = greatest(faceAttributes.emotion.happiness, "
              "faceAttributes.emotion.sadness), false)")


def _faces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FACES)


# --------------------------------------------------------------------------- latency


def latest_faces_latency_report(faces: DataFrame, n: int = 10, load_time: Column | None = None) -> DataFrame:
    """The ``n`` newest faces by capture time with capture-to-load lead time and key emotions.

    ``load_time`` is the time the rows were loaded; by default the latest
    response time in the table (the load ran right after the last answer).
    Nulls rank last and ties go to the smaller faceId; the plan is a
    ``TakeOrderedAndProject``, so no global sort happens.
    """
    if load_time is None:
        load_time = faces.select(F.max("api_response_timestamp")).scalar()
    attrs = "faceAttributes"
    top = (faces.select("faceId", "snapshot_timestamp",
                        F.col(f"{attrs}.age").alias("age"),
                        F.col(f"{attrs}.emotion.neutral").alias("neutral"),
                        F.col(f"{attrs}.emotion.anger").alias("anger"),
                        F.col(f"{attrs}.emotion.happiness").alias("happiness"))
           .orderBy(F.col("snapshot_timestamp").desc_nulls_last(), F.col("faceId").asc())
           .limit(n))
    return top.select("snapshot_timestamp", load_time.alias("load_time"),
                      whole_seconds(F.col("snapshot_timestamp"), load_time).alias("lead_time"),
                      "age", "neutral", "anger", "happiness")


def latest_faces_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest faces with their capture-to-load lead time in seconds."""
    return latest_faces_latency_report(_faces(spark, data_dir))


LATEST_FACES_LATENCY_SQL = """
WITH l AS (SELECT max(api_response_timestamp) AS lt FROM face_detections)
SELECT snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp,
       lt AT TIME ZONE 'UTC' AS load_time,
       date_sub('second', snapshot_timestamp, lt) AS lead_time,
       faceAttributes.age AS age,
       faceAttributes.emotion.neutral AS neutral,
       faceAttributes.emotion.anger AS anger,
       faceAttributes.emotion.happiness AS happiness
FROM face_detections, l
ORDER BY snapshot_timestamp DESC NULLS LAST, faceId ASC
LIMIT 10
"""


def response_latency_hourly_report(faces: DataFrame) -> DataFrame:
    """Per capture hour: calls, least, greatest and mean answer lag in whole seconds.

    A call is a distinct (capture, response) time pair.
    """
    calls = (faces.where(F.col("snapshot_timestamp").isNotNull())
             .select("snapshot_timestamp", "api_response_timestamp").distinct())
    lag = whole_seconds(F.col("snapshot_timestamp"), F.col("api_response_timestamp"))
    return (calls.select(utc_hour(F.col("snapshot_timestamp")).alias("hour"), lag.alias("lag"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("calls"), F.min("lag").alias("min_lag"),
                 F.max("lag").alias("max_lag"), F.avg("lag").alias("mean_lag")))


def response_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the face service took to answer, per capture hour."""
    return response_latency_hourly_report(_faces(spark, data_dir))


RESPONSE_LATENCY_HOURLY_SQL = """
WITH c AS (SELECT DISTINCT snapshot_timestamp, api_response_timestamp FROM face_detections
           WHERE snapshot_timestamp IS NOT NULL),
l AS (SELECT date_trunc('hour', snapshot_timestamp AT TIME ZONE 'UTC') AS hour,
             date_sub('second', snapshot_timestamp, api_response_timestamp) AS lag FROM c)
SELECT hour, count(*) AS calls, min(lag) AS min_lag, max(lag) AS max_lag, avg(lag) AS mean_lag
FROM l GROUP BY hour
"""


def late_face_rows_report(faces: DataFrame, threshold: int = 3600) -> DataFrame:
    """Faces answered more than ``threshold`` seconds after capture ('late') or before it ('early')."""
    lag = whole_seconds(F.col("snapshot_timestamp"), F.col("api_response_timestamp"))
    rows = (distinct_faces(faces.where(F.col("snapshot_timestamp").isNotNull()), "snapshot_timestamp",
                           "api_response_timestamp")
            .select("faceId", "snapshot_timestamp", "api_response_timestamp", lag.alias("lag_seconds")))
    kind = F.when(F.col("lag_seconds") > threshold, F.lit("late")).when(F.col("lag_seconds") < 0, F.lit("early"))
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull())


def late_face_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces pointing to a backlog (answer over an hour late) or a clock fault (answer before capture)."""
    return late_face_rows_report(_faces(spark, data_dir))


LATE_FACE_ROWS_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL}),
l AS (SELECT faceId, snapshot_timestamp, api_response_timestamp,
             date_sub('second', snapshot_timestamp, api_response_timestamp) AS lag_seconds
      FROM f WHERE snapshot_timestamp IS NOT NULL)
SELECT faceId, snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp,
       api_response_timestamp AT TIME ZONE 'UTC' AS api_response_timestamp, lag_seconds,
       CASE WHEN lag_seconds > 3600 THEN 'late' ELSE 'early' END AS kind
FROM l WHERE lag_seconds > 3600 OR lag_seconds < 0
"""


def response_latency_percentiles_report(faces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of answer lag per capture day.

    ``percentile_approx`` merges partial quantile summaries, so a day holding
    most of the calls is still aggregated map-side; rank error is 1/accuracy.
    """
    calls = (faces.where(F.col("snapshot_timestamp").isNotNull())
             .select("snapshot_timestamp", "api_response_timestamp").distinct())
    lag = whole_seconds(F.col("snapshot_timestamp"), F.col("api_response_timestamp"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return (calls.select(utc_date(F.col("snapshot_timestamp")).alias("day"), lag.alias("lag"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("day", "calls", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def response_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate answer-lag percentiles per capture day."""
    return response_latency_percentiles_report(_faces(spark, data_dir))


# --------------------------------------------------------------------------- mood


def leading_emotion_labels_report(faces: DataFrame) -> DataFrame:
    """Every face row labelled happy or sad from its happiness and sadness scores."""
    h = F.col("faceAttributes.emotion.happiness")
    s = F.col("faceAttributes.emotion.sadness")
    return faces.select("faceId", "snapshot_timestamp", h.alias("happiness"), s.alias("sadness"),
                        leading_emotion(h, s).alias("leading_emotion"))


def leading_emotion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Happy/sad label of every face in the nested face table, repeated rows kept."""
    return leading_emotion_labels_report(_faces(spark, data_dir))


LEADING_EMOTION_LABELS_SQL = f"""
SELECT faceId, snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp,
       faceAttributes.emotion.happiness AS happiness, faceAttributes.emotion.sadness AS sadness,
       CASE WHEN {_HAPPY_SQL} THEN 'happy' ELSE 'sad' END AS leading_emotion
FROM face_detections
"""


def hourly_mood_share_report(faces: DataFrame) -> DataFrame:
    """Happy and sad faces per capture hour and the happy share."""
    f = with_mood(distinct_capture_faces(faces))
    return (f.groupBy(utc_hour(F.col("snapshot_timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("faces"), F.count_if(F.col("happy")).alias("happy"))
            .select("hour", "faces", "happy", (F.col("faces") - F.col("happy")).alias("sad"),
                    (F.col("happy") / F.col("faces")).alias("happy_share")))


def hourly_mood_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of happy versus sad faces per capture hour."""
    return hourly_mood_share_report(_faces(spark, data_dir))


HOURLY_MOOD_SHARE_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL}),
h AS (SELECT date_trunc('hour', snapshot_timestamp AT TIME ZONE 'UTC') AS hour, {_HAPPY_SQL} AS happy
      FROM f WHERE snapshot_timestamp IS NOT NULL)
SELECT hour, count(*) AS faces, count(*) FILTER (WHERE happy) AS happy,
       count(*) FILTER (WHERE NOT happy) AS sad,
       count(*) FILTER (WHERE happy) / count(*) AS happy_share
FROM h GROUP BY hour
"""


def emotion_hourly_means_report(faces: DataFrame) -> DataFrame:
    """Mean of each emotion score per capture hour, with face and scored-face counts."""
    leaves = [F.col(f"faceAttributes.emotion.{e}").alias(e) for e in EMOTIONS]
    scored = F.col("faceAttributes.emotion").isNotNull().alias("scored")
    f = distinct_faces(faces.where(F.col("snapshot_timestamp").isNotNull()), "snapshot_timestamp", scored, *leaves)
    means = [F.avg(e).alias(f"mean_{e}") for e in EMOTIONS]
    return (f.groupBy(utc_hour(F.col("snapshot_timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("faces"), F.count_if("scored").alias("scored"), *means))


def emotion_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average of each of the eight emotion scores per capture hour."""
    return emotion_hourly_means_report(_faces(spark, data_dir))


EMOTION_HOURLY_MEANS_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL})
SELECT date_trunc('hour', snapshot_timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS faces,
       count(faceAttributes.emotion) AS scored,
       {", ".join(f"avg(faceAttributes.emotion.{e}) AS mean_{e}" for e in EMOTIONS)}
FROM f WHERE snapshot_timestamp IS NOT NULL GROUP BY 1
"""


def dominant_emotion_report(faces: DataFrame) -> DataFrame:
    """The strongest of the eight emotions of every distinct face, with its score."""
    name, score = dominant_emotion()
    return distinct_faces(faces, name.alias("dominant_emotion"), score.alias("score"))


def dominant_emotion_by_face(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of the strongest emotion for every face."""
    return dominant_emotion_report(_faces(spark, data_dir))


DOMINANT_EMOTION_SQL = f"""
WITH f AS (SELECT DISTINCT ON (faceId) faceId, faceAttributes.emotion AS e FROM face_detections),
g AS (SELECT faceId, e, greatest({", ".join(f"e.{x}" for x in EMOTIONS)}) AS top FROM f)
SELECT faceId,
       CASE {" ".join(f"WHEN e.{x} = top THEN '{x}'" for x in EMOTIONS)} END AS dominant_emotion,
       top AS score
FROM g
"""


def emotion_histogram_report(faces: DataFrame) -> DataFrame:
    """Faces per emotion and tenth of the score range; a score of 1.0 falls in the top bucket."""
    f = distinct_faces(faces, *[F.col(f"faceAttributes.emotion.{e}").alias(e) for e in EMOTIONS])
    pairs = F.explode(F.array(*[F.struct(F.lit(e).alias("emotion"), F.col(e).alias("x")) for e in EMOTIONS]))
    t = F.round(F.col("p.x") * 1000)
    bucket = F.least(F.floor(t / 100), F.lit(9)).cast("int")
    return (f.select(pairs.alias("p")).where(F.col("p.x").isNotNull())
            .groupBy(F.col("p.emotion").alias("emotion"), bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("faces")))


def emotion_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of each emotion score over ten equal buckets."""
    return emotion_histogram_report(_faces(spark, data_dir))


EMOTION_HISTOGRAM_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL}),
u AS ({" UNION ALL ".join(f"SELECT '{e}' AS emotion, faceAttributes.emotion.{e} AS x FROM f" for e in EMOTIONS)})
SELECT emotion, CAST(least(floor(round(x * 1000) / 100), 9) AS INTEGER) AS bucket, count(*) AS faces
FROM u WHERE x IS NOT NULL GROUP BY 1, 2
"""


def smile_happiness_correlation_report(faces: DataFrame) -> DataFrame:
    """Per gender, the Pearson correlation of smile and happiness over faces having both.

    Null when fewer than two such faces exist or either score never varies.
    """
    f = distinct_faces(faces, F.col("faceAttributes.gender").alias("gender"),
                       F.col("faceAttributes.smile").alias("smile"),
                       F.col("faceAttributes.emotion.happiness").alias("happiness"))
    both = F.col("smile").isNotNull() & F.col("happiness").isNotNull()
    x = F.when(both, F.col("smile"))
    y = F.when(both, F.col("happiness"))
    g = (f.groupBy("gender")
         .agg(F.count(x).alias("n"), F.corr(x, y).alias("c"),
              F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy")))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return g.select("gender", "n", F.when(ok, F.col("c")).alias("corr"))


def smile_happiness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely smile tracks happiness, per gender."""
    return smile_happiness_correlation_report(_faces(spark, data_dir))


SMILE_HAPPINESS_CORRELATION_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL}),
p AS (SELECT faceAttributes.gender AS gender,
             CASE WHEN faceAttributes.smile IS NOT NULL AND faceAttributes.emotion.happiness IS NOT NULL
                  THEN faceAttributes.smile END AS x,
             CASE WHEN faceAttributes.smile IS NOT NULL AND faceAttributes.emotion.happiness IS NOT NULL
                  THEN faceAttributes.emotion.happiness END AS y FROM f)
SELECT gender, count(x) AS n,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS corr
FROM p GROUP BY gender
"""


def mood_per_capture_report(faces: DataFrame) -> DataFrame:
    """Faces, happy faces, mean happiness and overall label of each capture second."""
    return capture_moods(distinct_capture_faces(faces))


def mood_per_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mood summary of each capture."""
    return mood_per_capture_report(_faces(spark, data_dir))


_CAPTURE_MOODS_SQL = f"""
SELECT snapshot_timestamp, count(*) AS faces, count(*) FILTER (WHERE {_HAPPY_SQL}) AS happy,
       avg(faceAttributes.emotion.happiness) AS mean_happiness
FROM ({_DISTINCT_FACES_SQL}) f WHERE snapshot_timestamp IS NOT NULL GROUP BY snapshot_timestamp
"""

MOOD_PER_CAPTURE_SQL = f"""
SELECT snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp, faces, happy, mean_happiness,
       CASE WHEN happy * 2 >= faces THEN 'happy' ELSE 'sad' END AS capture_mood
FROM ({_CAPTURE_MOODS_SQL}) c
"""


def mood_transitions_report(faces: DataFrame) -> DataFrame:
    """Per UTC day: captures, happy captures and how often consecutive captures flip mood.

    The window is partitioned by day, so one partition holds at most one
    capture per second of that day.
    """
    caps = capture_moods(distinct_capture_faces(faces)).withColumn("day", utc_date(F.col("snapshot_timestamp")))
    w = Window.partitionBy("day").orderBy("snapshot_timestamp")
    prev = F.lag("capture_mood").over(w)
    flips = caps.withColumn("flip", (prev.isNotNull() & (prev != F.col("capture_mood"))))
    return (flips.groupBy("day")
            .agg(F.count(F.lit(1)).alias("captures"), F.count_if("flip").alias("transitions"),
                 F.count_if(F.col("capture_mood") == "happy").alias("happy_captures")))


def mood_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often consecutive captures flip between happy and sad, per day."""
    return mood_transitions_report(_faces(spark, data_dir))


MOOD_TRANSITIONS_SQL = f"""
WITH c AS (SELECT snapshot_timestamp, CAST(snapshot_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
                  CASE WHEN happy * 2 >= faces THEN 'happy' ELSE 'sad' END AS mood
           FROM ({_CAPTURE_MOODS_SQL}) m),
l AS (SELECT *, lag(mood) OVER (PARTITION BY day ORDER BY snapshot_timestamp) AS prev FROM c)
SELECT day, count(*) AS captures, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> mood) AS transitions,
       count(*) FILTER (WHERE mood = 'happy') AS happy_captures
FROM l GROUP BY day
"""


def mood_sessions_report(faces: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Activity sessions: capture seconds more than ``gap_seconds`` apart start a new session.

    Gaps and islands without a global sort: windows are partitioned by UTC day
    (at most 86,400 capture seconds each); a small per-day table (one row per
    day with captures, so bounded by the time span) carries the previous day's
    last capture and latest session start across midnight.
    """
    return sessions_from_captures(capture_moods(distinct_capture_faces(faces)), gap_seconds)


def sessions_from_captures(captures: DataFrame, gap_seconds: int = 300, reuse_input: bool = True) -> DataFrame:
    """Sessions over per-second counts (``snapshot_timestamp``, ``faces``, ``happy``); see :func:`mood_sessions_report`.

    With ``reuse_input`` the per-second table is checkpointed once, because
    several branches read it; pass False when it is already a stored table.
    """
    day_us = 86_400_000_000
    gap_us = gap_seconds * 1_000_000
    caps = (captures.select(F.unix_micros("snapshot_timestamp").alias("t"), "faces", "happy")
            .withColumn("day", F.floor(F.col("t") / F.lit(day_us))))
    if reuse_input:
        caps = materialize(caps)
    w = Window.partitionBy("day").orderBy("t")
    caps = caps.withColumn("prev_in_day", F.lag("t").over(w))
    days = caps.groupBy("day").agg(F.max("t").alias("last_t"))
    days = days.withColumn("prev_day_last", F.lag("last_t").over(Window.orderBy("day")))
    caps = caps.join(days.select("day", "prev_day_last"), "day")
    prev = F.coalesce(F.col("prev_in_day"), F.col("prev_day_last"))
    caps = caps.withColumn("is_start", prev.isNull() | (F.col("t") - prev > gap_us))
    caps = caps.withColumn("start_in_day", F.max(F.when(F.col("is_start"), F.col("t"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    day_starts = (caps.groupBy("day").agg(F.max(F.when(F.col("is_start"), F.col("t"))).alias("last_start"))
                  .withColumn("carry_in", F.max("last_start").over(
                      Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))))
    caps = caps.join(day_starts.select("day", "carry_in"), "day")
    caps = caps.withColumn("session", F.coalesce(F.col("start_in_day"), F.col("carry_in")))
    return (caps.groupBy("session")
            .agg(F.max("t").alias("end"), F.count(F.lit(1)).alias("captures"),
                 F.sum("faces").alias("faces"), F.sum("happy").alias("happy"))
            .select(F.timestamp_micros("session").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"),
                    "captures", F.col("faces").cast("long").alias("faces"),
                    F.col("happy").cast("long").alias("happy")))


def mood_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions computed in one batch over the whole face table."""
    return mood_sessions_report(_faces(spark, data_dir))


MOOD_SESSIONS_SQL = f"""
WITH c AS ({_CAPTURE_MOODS_SQL}),
l AS (SELECT *, lag(snapshot_timestamp) OVER (ORDER BY snapshot_timestamp) AS prev FROM c),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR snapshot_timestamp - prev > INTERVAL 300 SECOND
                         THEN 1 ELSE 0 END) OVER (ORDER BY snapshot_timestamp ROWS UNBOUNDED PRECEDING) AS sid
      FROM l)
SELECT min(snapshot_timestamp) AT TIME ZONE 'UTC' AS session_start,
       max(snapshot_timestamp) AT TIME ZONE 'UTC' AS session_end,
       count(*) AS captures, CAST(sum(faces) AS BIGINT) AS faces, CAST(sum(happy) AS BIGINT) AS happy
FROM s GROUP BY sid
"""


def busiest_captures_report(faces: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` capture seconds with the most distinct faces, later seconds first on ties.

    Top-k runs as ``TakeOrderedAndProject``; the rank window sees only ``k`` rows.
    """
    counts = (distinct_faces(faces.where(F.col("snapshot_timestamp").isNotNull()), "snapshot_timestamp")
              .groupBy("snapshot_timestamp").agg(F.count(F.lit(1)).alias("faces")))
    order = [F.col("faces").desc(), F.col("snapshot_timestamp").desc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).orderBy("rank")


def busiest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty capture seconds with the most detected faces."""
    return busiest_captures_report(_faces(spark, data_dir))


BUSIEST_CAPTURES_SQL = f"""
WITH c AS (SELECT snapshot_timestamp, count(*) AS faces FROM ({_DISTINCT_FACES_SQL}) f
           WHERE snapshot_timestamp IS NOT NULL GROUP BY 1)
SELECT snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp, faces,
       CAST(row_number() OVER (ORDER BY faces DESC, snapshot_timestamp DESC) AS INTEGER) AS rank
FROM c ORDER BY faces DESC, snapshot_timestamp DESC LIMIT 20
"""


# --------------------------------------------------------------------------- demographics


def demographic_breakdown_report(faces: DataFrame) -> DataFrame:
    """Faces and mean smile by gender, age band and glasses."""
    a = "faceAttributes"
    f = distinct_faces(faces, F.col(f"{a}.gender").alias("gender"), age_band(F.col(f"{a}.age")).alias("age_band"),
                       F.col(f"{a}.glasses").alias("glasses"), F.col(f"{a}.smile").alias("smile"))
    return (f.groupBy("gender", "age_band", "glasses")
            .agg(F.count(F.lit(1)).alias("faces"), F.avg("smile").alias("mean_smile")))


def demographic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face counts and average smile by gender, age band and glasses type."""
    return demographic_breakdown_report(_faces(spark, data_dir))


DEMOGRAPHIC_BREAKDOWN_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL})
SELECT faceAttributes.gender AS gender,
       CASE WHEN faceAttributes.age >= 65 THEN '65+' WHEN faceAttributes.age >= 55 THEN '55-64'
            WHEN faceAttributes.age >= 45 THEN '45-54' WHEN faceAttributes.age >= 35 THEN '35-44'
            WHEN faceAttributes.age >= 25 THEN '25-34' WHEN faceAttributes.age >= 18 THEN '18-24'
            WHEN faceAttributes.age >= 0 THEN '0-17' END AS age_band,
       faceAttributes.glasses AS glasses, count(*) AS faces, avg(faceAttributes.smile) AS mean_smile
FROM f GROUP BY 1, 2, 3
"""


def mood_by_demographic_report(faces: DataFrame) -> DataFrame:
    """Happy share and mean happiness and sadness per gender and age band (distinct faces)."""
    a = "faceAttributes"
    f = with_mood(distinct_faces(faces, F.col(f"{a}.gender").alias("gender"),
                                 age_band(F.col(f"{a}.age")).alias("age_band"), *mood_leaves()))
    return (f.groupBy("gender", "age_band")
            .agg(F.count(F.lit(1)).alias("faces"), F.count_if("happy").alias("happy"),
                 F.avg("happiness").alias("mean_happiness"), F.avg("sadness").alias("mean_sadness"))
            .withColumn("happy_share", F.col("happy") / F.col("faces")))


def mood_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the happy/sad mood splits across genders and age bands."""
    return mood_by_demographic_report(_faces(spark, data_dir))


MOOD_BY_DEMOGRAPHIC_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL}),
g AS (SELECT faceAttributes.gender AS gender,
             CASE WHEN faceAttributes.age >= 65 THEN '65+' WHEN faceAttributes.age >= 55 THEN '55-64'
                  WHEN faceAttributes.age >= 45 THEN '45-54' WHEN faceAttributes.age >= 35 THEN '35-44'
                  WHEN faceAttributes.age >= 25 THEN '25-34' WHEN faceAttributes.age >= 18 THEN '18-24'
                  WHEN faceAttributes.age >= 0 THEN '0-17' END AS age_band,
             faceAttributes.emotion.happiness AS happiness, faceAttributes.emotion.sadness AS sadness,
             {_HAPPY_SQL} AS happy
      FROM f)
SELECT gender, age_band, count(*) AS faces, count(*) FILTER (WHERE happy) AS happy,
       avg(happiness) AS mean_happiness, avg(sadness) AS mean_sadness,
       count(*) FILTER (WHERE happy) / count(*) AS happy_share
FROM g GROUP BY 1, 2
"""


def age_quantiles_by_gender_report(faces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact face count and approximate median and 90th percentile of age per gender."""
    f = distinct_faces(faces.where(F.col("faceAttributes.age").isNotNull()),
                       F.col("faceAttributes.gender").alias("gender"), F.col("faceAttributes.age").alias("age"))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (f.groupBy("gender")
            .agg(F.count(F.lit(1)).alias("faces"), q.alias("q"))
            .select("gender", "faces", F.col("q")[0].alias("age_p50"), F.col("q")[1].alias("age_p90")))


def age_quantiles_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of estimated age per gender."""
    return age_quantiles_by_gender_report(_faces(spark, data_dir))


def distinct_faces_per_hour_report(faces: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct faces answered per UTC hour, from a HyperLogLog sketch per hour.

    DataSketches HLL counts small sets through its exact coupon modes and has
    about 1.04 / 2^(lg_config_k / 2) relative error beyond them (0.8% at 14).
    Sketches aggregate map-side; :func:`hourly_face_sketches` keeps them so
    longer periods can be merged without rereading faces.
    """
    return hourly_face_sketches(faces, lg_config_k).select(
        "hour", F.hll_sketch_estimate("sketch").alias("approx_faces"))


def hourly_face_sketches(faces: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One mergeable HLL sketch of faceIds per UTC response hour (merge with ``hll_union_agg``)."""
    return (faces.groupBy(utc_hour(F.col("api_response_timestamp")).alias("hour"))
            .agg(F.hll_sketch_agg("faceId", lg_config_k).alias("sketch")))


def distinct_faces_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct faces answered per hour, cheap over the whole history."""
    return distinct_faces_per_hour_report(_faces(spark, data_dir))


# --------------------------------------------------------------------------- projections


def face_attribute_columns_report(faces: DataFrame) -> DataFrame:
    """The 15 attribute leaves of every face row, repeated rows kept."""
    return faces.select(*attribute_columns())


def face_attribute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Face attributes as 15 plain columns for ad hoc analysis."""
    return face_attribute_columns_report(_faces(spark, data_dir))


_ATTRIBUTE_SQL = ", ".join(
    ["faceAttributes.age AS age"]
    + [f"faceAttributes.emotion.{e} AS {e}" for e in EMOTIONS]
    + [f"faceAttributes.facialHair.{h} AS {h}" for h in ("beard", "moustache", "sideburns")]
    + [f"faceAttributes.{n} AS {n}" for n in ("gender", "glasses", "smile")])

FACE_ATTRIBUTE_COLUMNS_SQL = f"SELECT {_ATTRIBUTE_SQL} FROM face_detections"

# The 22 flat face columns in DuckDB.
FLAT_FACE_SQL = ("faceId, " + ", ".join(f"struct_extract(faceRectangle, '{n}') AS \"{n}\""
                                         for n in ("height", "left", "top", "width"))
                 + f", {_ATTRIBUTE_SQL}, snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp, "
                 "api_response_timestamp AT TIME ZONE 'UTC' AS api_response_timestamp")


def capture_object_keys_report(faces: DataFrame) -> DataFrame:
    """Object keys of each capture second: bare, image, grey image and face JSON."""
    epoch = epoch_seconds(F.col("snapshot_timestamp"))
    caps = (faces.where(F.col("snapshot_timestamp").isNotNull())
            .select(epoch.alias("capture_epoch")).distinct())
    e = F.col("capture_epoch")
    return caps.select(e, key_for(e, KEY_BARE).alias("key_bare"), key_for(e, KEY_IMAGE).alias("key_image"),
                       key_for(e, KEY_GREY).alias("key_grey"), key_for(e, KEY_JSON).alias("key_json"))


def capture_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys under which each capture's image and face JSON are stored."""
    return capture_object_keys_report(_faces(spark, data_dir))


CAPTURE_OBJECT_KEYS_SQL = """
WITH c AS (SELECT DISTINCT CAST(floor(epoch_us(snapshot_timestamp) / 1000000) AS BIGINT) AS e
           FROM face_detections WHERE snapshot_timestamp IS NOT NULL)
SELECT e AS capture_epoch, CAST(e AS VARCHAR) AS key_bare, 'picam_jpg/' || e || '.jpg' AS key_image,
       'picam_grey_jpeg/' || e AS key_grey, 'face_api_json/' || e || '.json' AS key_json
FROM c
"""


# --------------------------------------------------------------------------- deduplication


def face_reprocess_dedup_report(faces: DataFrame) -> DataFrame:
    """Collapse faces recorded twice because a capture was processed again.

    Rows with equal capture time, rectangle and attributes (nulls equal at
    every level) are one face; the earliest answer wins, ties by smaller faceId.
    """
    members = distinct_faces(faces)
    first = F.min(F.struct("api_response_timestamp", "faceId"))
    return (members.groupBy("snapshot_timestamp", "faceRectangle", "faceAttributes")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select(F.col("first.faceId").alias("faceId"), "snapshot_timestamp",
                    F.col("first.api_response_timestamp").alias("api_response_timestamp"), "copies"))


def face_reprocess_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces recorded twice by reprocessing, kept once with their first response."""
    return face_reprocess_dedup_report(_faces(spark, data_dir))


FACE_REPROCESS_DEDUP_SQL = f"""
WITH f AS ({_DISTINCT_FACES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_timestamp, faceRectangle, faceAttributes
                                   ORDER BY api_response_timestamp, faceId) AS rn,
             count(*) OVER (PARTITION BY snapshot_timestamp, faceRectangle, faceAttributes) AS copies
      FROM f)
SELECT faceId, snapshot_timestamp AT TIME ZONE 'UTC' AS snapshot_timestamp,
       api_response_timestamp AT TIME ZONE 'UTC' AS api_response_timestamp, copies
FROM r WHERE rn = 1
"""


#: Characters of face JSON after which a chunk ends.
_CHUNK_CHARS = 4_000_000
_CHUNK_SCHEMA = "capture_key long, part long, faces long, text string"


def _json_chunks(batches):
    """Consecutive face JSON texts of one capture second in a partition, comma-joined into chunks of bounded size.

    Input rows are sorted by (capture_key, faceId) within the partition;
    ``part`` orders the chunks of a second within and across partitions.
    """
    from pyspark import TaskContext

    part = TaskContext.get().partitionId() << 32
    key, texts, size = None, [], 0

    def chunk():
        return pa.RecordBatch.from_arrays(
            [pa.array([key], pa.int64()), pa.array([part], pa.int64()), pa.array([len(texts)], pa.int64()),
             pa.array([",".join(texts)], pa.string())], names=["capture_key", "part", "faces", "text"])

    for batch in batches:
        for k, doc in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if texts and (k != key or size >= _CHUNK_CHARS):
                yield chunk()
                part, texts, size = part + 1, [], 0
            key = k
            texts.append(doc)
            size += len(doc)
    if texts:
        yield chunk()


def face_json_chunks(faces: DataFrame) -> DataFrame:
    """The faces of each capture second as JSON texts in chunks: ``capture_key``, ``part``, ``faces``, ``text``.

    A second's chunks in the order of ``part`` hold its faces by faceId. Faces
    are serialized in parallel and range-partitioned by (capture second,
    faceId), so a second holding a large share of all faces (a stuck camera
    clock) is spread over many tasks.
    """
    ship_package(faces.sparkSession)
    f = faces.where(F.col("snapshot_timestamp").isNotNull()).dropDuplicates(["faceId"])
    key = epoch_seconds(F.col("snapshot_timestamp"))
    element = F.struct("faceId", "faceRectangle", "faceAttributes", key.alias("capturetime"))
    docs = f.select(key.alias("capture_key"), F.to_json(element, {"ignoreNullFields": "false"}).alias("doc"),
                    "faceId")
    ordered = (docs.repartitionByRange("capture_key", "faceId").sortWithinPartitions("capture_key", "faceId")
               .select("capture_key", "doc"))
    return ordered.mapInArrow(_json_chunks, _CHUNK_SCHEMA)


def faces_to_json_report(faces: DataFrame) -> DataFrame:
    """One UTF-8 JSON array per capture second, faces ordered by faceId, as producers upload them.

    Each element carries faceId, faceRectangle, faceAttributes (nulls written
    as null) and ``capturetime`` as an integer. Only the chunk texts of a
    second are joined at the end; to store arrays too large for one value,
    write the chunks as parts of an object instead.
    """
    grouped = (face_json_chunks(faces).groupBy("capture_key")
               .agg(F.sum("faces").alias("faces"), F.sort_array(F.collect_list(F.struct("part", "text"))).alias("c")))
    text = F.concat(F.lit("["), F.array_join(F.transform("c", lambda c: c["text"]), ","), F.lit("]"))
    return grouped.select("capture_key", "faces", F.encode(text, "UTF-8").alias("json"))


def faces_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces of each capture serialized as one JSON array."""
    return faces_to_json_report(_faces(spark, data_dir))


FACES_TO_JSON_SQL = """
WITH f AS (SELECT DISTINCT ON (faceId) * FROM face_detections WHERE snapshot_timestamp IS NOT NULL)
SELECT CAST(floor(epoch_us(snapshot_timestamp) / 1000000) AS BIGINT) AS capture_key, count(*) AS faces,
       to_json(list({'faceId': faceId, 'faceRectangle': faceRectangle, 'faceAttributes': faceAttributes,
                     'capturetime': CAST(floor(epoch_us(snapshot_timestamp) / 1000000) AS BIGINT)}
                    ORDER BY faceId)) AS json
FROM f GROUP BY 1
"""
