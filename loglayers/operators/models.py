"""Client and traffic models: bot scoring, behaviour clusters, hourly anomaly
flags and a next-day request forecast.

Features are per-client (or per-hour) aggregates computed with one
partially aggregated group-by over the log, so a client holding a large
share of the rows is combined on the map side.  Models train on those small
aggregate tables with Spark MLlib; scoring is a projection over them.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglayers.functions import cleansed_time, hour_start, log_time
from loglayers.operators.projection import project_once

# Agent words that announce an automated client.
BOT_AGENT_WORDS = (
    r"(?i)(bot|crawl|spider|slurp|fetch|python|curl|wget|scan|http-client|java/|compatible;|libwww|scrapy|okhttp|go-http)"
)
# Target suffixes of static assets.
STATIC_SUFFIXES = r"(?i)\.(css|js|png|jpe?g|gif|webp|svg|ico|woff2?)(\?.*)?$"

CLIENT_FEATURES = [
    "log_requests",
    "path_variety",
    "agent_variety",
    "head_share",
    "get_share",
    "post_share",
    "other_method_share",
    "no_referrer_share",
    "client_error_share",
    "server_error_share",
    "night_share",
    "log_rate",
    "query_share",
    "static_share",
    "bot_agent_share",
    "hour_spread",
    "active_days",
    "top_agent_share",
]


def client_features(parsed: DataFrame) -> DataFrame:
    """Per-client behaviour features from parsed log lines (ten fields)."""
    t = log_time(F.col("time_token"))
    method = F.get(F.split(F.col("request_line"), " "), 0)
    target = F.get(F.split(F.col("request_line"), " "), 1)
    rows = parsed.where(F.col("ip").isNotNull()).select(
        "ip",
        method.alias("method"),
        target.alias("target"),
        F.col("agent"),
        F.col("referrer"),
        F.col("status_code"),
        t.alias("t"),
    )
    n = F.count(F.lit(1))

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    agg = rows.groupBy("ip").agg(
        n.alias("requests"),
        F.approx_count_distinct("target", 0.02).alias("targets"),
        F.approx_count_distinct("agent", 0.02).alias("agents"),
        share(F.col("method") == "HEAD").alias("head_share"),
        share(F.col("method") == "GET").alias("get_share"),
        share(F.col("method") == "POST").alias("post_share"),
        share(~F.col("method").isin("GET", "POST", "HEAD")).alias("other_method_share"),
        share(F.coalesce(F.col("referrer") == "-", F.lit(True))).alias("no_referrer_share"),
        share(F.col("status_code").startswith("4")).alias("client_error_share"),
        share(F.col("status_code").startswith("5")).alias("server_error_share"),
        share(F.hour("t") < 6).alias("night_share"),
        F.approx_count_distinct(hour_start(F.col("t")), 0.02).alias("active_hours"),
        share(F.col("target").contains("?")).alias("query_share"),
        share(F.col("target").rlike(STATIC_SUFFIXES)).alias("static_share"),
        share(F.col("agent").rlike(BOT_AGENT_WORDS)).alias("bot_agent_share"),
        F.stddev_pop(F.hour("t")).alias("hour_spread"),
        F.approx_count_distinct(F.to_date("t"), 0.02).alias("active_days"),
    )
    # Share of the client's requests made with its most used agent: two
    # aggregations, (ip, agent) then ip, both partially aggregated.
    top_agent = (
        rows.groupBy("ip", "agent")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy("ip")
        .agg((F.max("c") / F.sum("c")).alias("top_agent_share"))
    )
    agg = agg.join(top_agent, "ip")
    return agg.select(
        "ip",
        F.log1p("requests").alias("log_requests"),
        (F.col("targets") / F.col("requests")).alias("path_variety"),
        (F.col("agents") / F.col("requests")).alias("agent_variety"),
        "head_share",
        "get_share",
        "post_share",
        "other_method_share",
        "no_referrer_share",
        "client_error_share",
        "server_error_share",
        "night_share",
        F.log1p(F.col("requests") / F.greatest(F.col("active_hours"), F.lit(1))).alias("log_rate"),
        "query_share",
        "static_share",
        "bot_agent_share",
        F.coalesce(F.col("hour_spread"), F.lit(0.0)).alias("hour_spread"),
        F.col("active_days").cast("double").alias("active_days"),
        "top_agent_share",
    ).fillna(0.0)


def review_labels(verdicts: DataFrame) -> DataFrame:
    """Each client's latest review as a label: bot 1.0, human 0.0; others dropped."""
    latest = verdicts.groupBy("ip").agg(F.max_by(F.lower(F.trim("verdict")), "reviewed_at").alias("verdict"))
    return latest.where(F.col("verdict").isin("bot", "human")).select(
        "ip", F.when(F.col("verdict") == "bot", 1.0).otherwise(0.0).alias("label")
    )


# The features that the bot model may use.
BOT_MODEL_FEATURES = ["bot_agent_share", "top_agent_share", "static_share", "no_referrer_share", "path_variety", "head_share"]


def _fit_bot_model(labeled: DataFrame, features: DataFrame, folds: int = 3) -> Column | None:
    """The evidence for a bot in a client's features, as a column; None unless both classes are labeled.

    Reviews are often wrong, and bots are few.  Both classes weigh the same,
    however many labels they have, and a penalty leaves out features that
    separate them no better than chance; how strict it is, cross-validation
    among these labels decides.  Evidence counts from the median of all
    clients, so that the scores of models taught by different labels compare.
    """
    n = {row.label: row["count"] for row in labeled.groupBy("label").count().collect()}
    if len(n) < 2:
        return None
    total = sum(n.values())
    weight = F.when(F.col("label") == 1.0, total / (2.0 * n[1.0])).otherwise(total / (2.0 * n[0.0]))
    # The standard error of the gradient at zero, with standardised features.
    chance = math.sqrt(1 / n[0.0] + 1 / n[1.0]) / 4
    learner = LogisticRegression(weightCol="weight", regParam=chance, elasticNetParam=1.0, maxIter=50, tol=1e-4)
    if min(n.values()) > 2 * folds:
        grid = ParamGridBuilder().addGrid(learner.regParam, [chance / 4, chance, 2 * chance]).build()
        judge = BinaryClassificationEvaluator(metricName="areaUnderROC")
        learner = CrossValidator(estimator=learner, estimatorParamMaps=grid, evaluator=judge, numFolds=folds, parallelism=8, seed=1)
    rows = VectorAssembler(inputCols=BOT_MODEL_FEATURES, outputCol="features").transform(labeled.withColumn("weight", weight))
    model = learner.fit(rows)
    weights = getattr(model, "bestModel", model).coefficients.toArray()
    evidence = sum((F.lit(float(w)) * F.col(name) for w, name in zip(weights, BOT_MODEL_FEATURES)), F.lit(0.0))
    usual = features.agg(F.percentile_approx(evidence, 0.5, 10_000)).first()[0]
    return evidence - F.lit(usual)


def bot_client_scores(features: DataFrame, labels: DataFrame, folds: int = 5, bot_share: float = 0.1) -> DataFrame:
    """A bot score for every client; labeled clients are scored out of fold.

    Labeled clients are split into ``folds`` groups by a hash of the address;
    each group is scored by a model trained on the other groups, so no
    labeled client's score comes from a model that saw its label.  Unlabeled
    clients are scored by a model trained on every label.  A client without
    evidence for or against it has the score ``bot_share``.
    """
    flagged = features.join(labels, "ip", "left").withColumn("fold", F.when(F.col("label").isNotNull(), F.pmod(F.xxhash64("ip"), F.lit(folds))))
    labeled = flagged.where("label is not null").checkpoint(eager=True)
    evidence = _fit_bot_model(labeled, features)
    for fold in range(folds):
        held_out = _fit_bot_model(labeled.where(F.col("fold") != fold), features)
        evidence = F.when(F.col("fold") == fold, F.lit(0.0) if held_out is None else held_out).otherwise(F.lit(0.0) if evidence is None else evidence)
    score = 1 / (1 + F.exp(F.lit(math.log(1 / bot_share - 1)) - evidence))
    scored = flagged.select("ip", score.alias("bot_score"))
    return scored.join(labels.select("ip", F.lit(True).alias("labeled")), "ip", "left").select(
        "ip",
        F.col("bot_score").cast("double"),
        (F.col("bot_score") >= 0.5).alias("is_bot"),
        F.coalesce(F.col("labeled"), F.lit(False)).alias("labeled"),
    )


# ----------------------------------------------------------------- behaviour clusters

CLUSTER_FEATURES = [
    "put_share",
    "post_share",
    "head_share",
    "other_share",
    "log_rate",
    "error_share",
    "compatible_share",
    "no_agent_token_share",
    "windows_share",
    "mobile_share",
]


def cleansed_client_profile(cleansed: DataFrame) -> DataFrame:
    """Per-client method mix, request rate, error share and agent-token mix."""
    rows = cleansed.where(F.col("ip").isNotNull()).select(
        "ip", "method", "status_code", "user_agent", hour_start(cleansed_time(F.col("datetime"))).alias("hour")
    )

    def share(cond):
        return F.avg(F.when(cond, 1.0).otherwise(0.0))

    agg = rows.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        share(F.col("method") == "PUT").alias("put_share"),
        share(F.col("method") == "POST").alias("post_share"),
        share(F.col("method") == "HEAD").alias("head_share"),
        share(~F.coalesce(F.col("method").isin("PUT", "POST", "HEAD"), F.lit(False))).alias("other_share"),
        F.approx_count_distinct("hour", 0.02).alias("active_hours"),
        share(F.col("status_code") >= 400).alias("error_share"),
        share(F.col("user_agent") == "(compatible;").alias("compatible_share"),
        share(F.col("user_agent").isNull()).alias("no_agent_token_share"),
        share(F.col("user_agent") == "(Windows").alias("windows_share"),
        share(F.col("user_agent").isin("(iPhone;", "(Linux;")).alias("mobile_share"),
    )
    return agg.withColumn(
        "log_rate", F.log1p(F.col("requests") / F.greatest(F.col("active_hours"), F.lit(1)))
    ).fillna(0.0)


def client_method_clusters(cleansed: DataFrame, k: int = 5, seed: int = 3) -> DataFrame:
    """Cluster clients by behaviour (k-means on standardised profiles).

    Returns each client's ``cluster``, its distance to the cluster centre
    (how typical it is) and the profile it was clustered on.
    """
    profile = cleansed_client_profile(cleansed).checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(profile)
    centers = model.stages[-1].clusterCenters()
    spark = cleansed.sparkSession
    center_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, center array<double>"
    )
    scored = model.transform(profile).withColumn("__f", vector_to_array("features"))
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("__f", "center", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return scored.join(F.broadcast(center_df), "cluster").select(
        "ip",
        F.col("cluster").cast("int"),
        distance.alias("distance"),
        F.col("requests").cast("long"),
        *CLUSTER_FEATURES,
    )


# ----------------------------------------------------------------- hourly series models


def hourly_series(cleansed: DataFrame) -> DataFrame:
    """Requests, distinct clients and the busiest client's share per clock hour."""
    timed = project_once(cleansed, hour_start(cleansed_time(F.col("datetime"))).alias("hour"), F.col("ip")).where(
        F.col("hour").isNotNull()
    )
    per_client = timed.groupBy("hour", "ip").agg(F.count(F.lit(1)).alias("c"))
    return per_client.groupBy("hour").agg(
        F.sum("c").cast("long").alias("requests"),
        F.count("ip").alias("clients"),
        (F.max("c") / F.sum("c")).alias("top_client_share"),
    )


def full_series(series: DataFrame) -> DataFrame:
    """An hourly series with a row of zeros for every silent hour between its first and last."""
    span = series.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour"))
    return every.join(series, "hour", "left").na.fill(0)


def hourly_traffic_anomalies(cleansed: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score every hour of the logged span against the log's own daily and weekly pattern.

    The expected volume of an hour is the median of the same hour of day,
    scaled by its weekday's level relative to all days; the spread is the
    median absolute deviation of the same hour of day.  An hour is flagged
    when its robust z-score of requests, or of the busiest client's share
    (one client dominating the hour), passes ``threshold``.  Silent hours
    count as zero requests, so an outage is flagged too.  The series has one
    row per hour, so every window here is over a small table.
    """
    series = full_series(hourly_series(cleansed)).select(
        "*",
        F.hour("hour").alias("hod"),
        F.dayofweek("hour").alias("dow"),
        F.to_date("hour").alias("day"),
    )
    by_hod = Window.partitionBy("hod")
    daily = series.groupBy("day", "dow").agg(F.sum("requests").alias("day_requests"))
    all_level = daily.agg(F.median("day_requests")).first()[0] or 1.0
    # one row per weekday: at most seven rows
    factors = daily.groupBy("dow").agg(
        (F.median("day_requests") / F.lit(float(max(all_level, 1.0)))).alias("dow_factor")
    )
    scored = (
        series.join(F.broadcast(factors), "dow", "left")
        .withColumn("hod_median", F.median("requests").over(by_hod))
        .withColumn("abs_dev", F.abs(F.col("requests") - F.col("hod_median")))
        .withColumn("hod_mad", F.median("abs_dev").over(by_hod))
        .withColumn("share_median", F.median("top_client_share").over(by_hod))
        .withColumn("share_mad", F.median(F.abs(F.col("top_client_share") - F.col("share_median"))).over(by_hod))
    )
    expected = F.col("hod_median") * F.coalesce(F.col("dow_factor"), F.lit(1.0))
    volume_z = (F.col("requests") - expected) / (1.4826 * F.col("hod_mad") + 1.0)
    share_z = (F.col("top_client_share") - F.col("share_median")) / (1.4826 * F.col("share_mad") + 0.01)
    out = scored.select(
        "hour",
        "requests",
        "clients",
        "top_client_share",
        expected.cast("double").alias("expected_requests"),
        volume_z.alias("volume_score"),
        share_z.alias("client_mix_score"),
    )
    reason = (
        F.when(F.abs(F.col("volume_score")) >= threshold, F.when(F.col("volume_score") > 0, "volume_high").otherwise("volume_low"))
        .when(F.col("client_mix_score") >= threshold, "client_mix")
    )
    return out.withColumn("reason", reason).withColumn("is_anomaly", F.col("reason").isNotNull())


def request_rate_forecast(cleansed: DataFrame, half_life_days: float = 7.0, until=None) -> DataFrame:
    """Requests forecast for each hour of the day after the last logged hour.

    The forecast of an hour of day is its weighted mean over the whole logged
    span, silent hours counting as zero; a day weighs half as much as one
    ``half_life_days`` later.  The band is two weighted standard deviations
    wide on either side.  An hour of day outside a span shorter than a day
    gets the mean of all hours.  ``until`` cuts the history (for backtests).
    """
    series = hourly_series(cleansed).select("hour", "requests")
    if until is not None:
        series = series.where(F.col("hour") < F.lit(until).cast("timestamp_ntz"))
    last = F.max("hour").alias("last")
    weighed = (
        full_series(series)
        .join(series.agg(last), F.lit(True))  # one row
        .withColumn("weight", F.pow(F.lit(0.5), F.timestamp_diff("HOUR", F.col("hour"), F.col("last")) / (24 * half_life_days)))
    )
    total = F.sum("weight")
    mean = F.sum(F.col("weight") * F.col("requests")) / total
    square = F.sum(F.col("weight") * F.col("requests") * F.col("requests")) / total
    moments = [mean.alias("mean"), F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))).alias("sd")]
    by_hour = weighed.groupBy(F.hour("hour").alias("hod")).agg(*moments)
    overall = weighed.agg(last, *[x.alias(f"any_{n}") for x, n in zip(moments, ("mean", "sd"))]).where("last is not null")
    next_day = F.date_trunc("DAY", "last").cast("timestamp_ntz") + F.expr("interval 1 day")
    hours = overall.select(
        "any_mean", "any_sd", F.explode(F.sequence(next_day, next_day + F.expr("interval 23 hours"), F.expr("interval 1 hour"))).alias("hour")
    )
    forecast, sd = F.coalesce("mean", "any_mean"), F.coalesce("sd", "any_sd")
    return hours.join(by_hour, F.hour("hour") == F.col("hod"), "left").select(
        "hour",
        forecast.alias("forecast_requests"),
        F.greatest(forecast - 2 * sd, F.lit(0.0)).alias("low"),
        (forecast + 2 * sd).alias("high"),
    )
