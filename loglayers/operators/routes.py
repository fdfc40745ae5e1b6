"""The site's routes, learned from the requested targets, and the click paths that many visits share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglayers.operators.clients import number_sessions, timed_requests
from loglayers.operators.numbering import dense_row_numbers
from loglayers.session import checkpoint_root, new_run_dir

#: Stands in a route for a part that takes many different texts.
ANY_PART = "{*}"


def target_path(request: Column) -> Column:
    """A target without its query and fragment."""
    return F.regexp_extract(request, "^[^?#]*", 0)


def learn_routes(cleansed: DataFrame, most_texts: int = 30) -> DataFrame:
    """Each requested ``path`` with its ``requests`` and its ``route``.

    Going from left to right, paths that agree in all earlier parts form a
    group.  Where the next part of a group takes more than ``most_texts``
    different texts, it becomes ``{*}`` in all its paths.  Groups of at most
    ``most_texts`` paths cannot change any more and leave the search.
    """
    spark = cleansed.sparkSession
    folder, level, settled = new_run_dir(spark, "routes"), 0, []
    paths = cleansed.where("request is not null").groupBy(target_path(F.col("request")).alias("path")).agg(F.count("*").alias("requests"))
    paths = paths.withColumn("parts", F.split("path", "/", -1))
    while True:
        paths.write.parquet(f"{folder}/paths-{level}")
        paths = spark.read.parquet(f"{folder}/paths-{level}").withColumn("group", F.slice("parts", 1, level))
        following = paths.where(F.size("parts") > level)
        groups = following.groupBy("group", F.get("parts", F.lit(level))).agg(F.count("*").alias("paths"))
        groups = groups.groupBy("group").agg(F.count("*").alias("texts"), F.sum("paths").alias("paths")).where(F.col("paths") > most_texts)
        # Stored groups are a plain input, so a group with very many paths is split over tasks.
        groups.select("group", (F.col("texts") > most_texts).alias("wide")).write.parquet(f"{folder}/groups-{level}")
        groups = spark.read.parquet(f"{folder}/groups-{level}")
        settled += [paths.where(F.size("parts") <= level), following.join(groups, "group", "left_anti")]
        if groups.isEmpty():
            break
        widened = F.concat("group", F.array(F.lit(ANY_PART)), F.slice("parts", level + 2, F.size("parts")))
        paths = following.join(groups, "group").select("path", "requests", F.when(F.col("wide"), widened).otherwise(F.col("parts")).alias("parts"))
        level += 1
    columns = ["path", "requests", F.array_join("parts", "/").alias("route")]
    return reduce(DataFrame.union, [part.select(*columns) for part in settled])


def site_routes(learned: DataFrame) -> DataFrame:
    """Per route: its different paths and all their requests."""
    return learned.groupBy("route").agg(F.count("*").alias("paths"), F.sum("requests").alias("requests"))


def common_click_paths(
    cleansed: DataFrame, learned: DataFrame, least_visits: int = 2, least_share: float = 0.0005, gap_seconds: int = 1800
) -> DataFrame:
    """Runs of consecutive routes found in at least ``least_visits`` visits and ``least_share`` of all visits.

    Visits are those of ``client_sessions``; ``learned`` gives each path's
    route.  A visit's steps are ordered by time and ``row_id``, requests
    without a target are skipped, and a visit counts once for each run.

    A run can only be common if both runs that lack one of its ends are, so
    runs grow by one step at a time from two common ones that overlap.  Steps
    are numbered across all visits, which lets tasks share one long visit.
    """
    checkpoint_root(cleansed.sparkSession)
    requests = timed_requests(cleansed, "row_id", target_path(F.col("request")).alias("path"))
    points = number_sessions(requests.select("ip", "time").distinct(), gap_seconds).checkpoint()
    all_visits = points.select("ip", "session_no").distinct().count()
    steps = requests.join(learned.select("path", "route"), "path").join(points, ["ip", "time"])
    steps = dense_row_numbers(steps.select("ip", "session_no", "time", "row_id", "route"), ["ip", "time", "row_id", "route"], id_col="step")
    runs, found, length = steps.select("step", "ip", "session_no", F.array("route").alias("path")), [], 1
    while True:
        runs = runs.checkpoint()
        visits = runs.groupBy("path").agg(F.count_distinct("ip", "session_no").alias("visits"))
        share = F.col("visits") / F.lit(all_visits)
        common = visits.select("path", F.lit(length).alias("steps"), "visits", share.alias("share"))
        common = common.where((F.col("visits") >= least_visits) & (F.col("share") >= least_share)).checkpoint()
        found.append(common)
        if common.isEmpty():
            return reduce(DataFrame.union, found)
        # At most (mean steps of a visit / least_share) runs of one length are common.
        kept = runs.join(F.broadcast(common.select("path")), "path", "left_semi")
        after = kept.select((F.col("step") - 1).alias("step"), "ip", "session_no", F.element_at("path", -1).alias("next"))
        runs = kept.join(after, ["step", "ip", "session_no"]).select("step", "ip", "session_no", F.array_append("path", F.col("next")).alias("path"))
        length += 1
