"""Models trained and applied with Spark ML.

* ride duration: gradient-boosted trees on the logarithm of the duration
  over the geodesic length of the route, the start hour, the weekday and whether the ride is a round trip,
  trained on earlier rides and evaluated on the latest two weeks;
* station demand: linear regression of daily ride starts over the same station's
  counts in earlier weeks, forecasting the week after the known rides;
* review rating: multinomial logistic regression over hashed TF-IDF
  features of the review text and its summary, trained on earlier dumps and
  applied to reviews first sent in the last two dumps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import date_lit
from ridgeline.plans.routes import pair_distances, utc_hour
from ridgeline.plans.staging import stage_reviews
from ridgeline.session import scratch_path
from ridgeline.sources.tables import read_table

HOLDOUT_DAYS = 14
WEEK = 7
#: Weeks before a day whose rides tell how many to expect on it.
DEMAND_WEEKS = 6


def ride_features(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Resolvable rides with a positive duration, with model features."""
    timed = rides.where(F.col("duration") > 0)
    pair = ["start_station_id", "end_station_id"]
    r = timed.select("rental_id", *pair, "start_date", "duration").dropDuplicates()
    j = r.join(pair_distances(timed, stations, scratch_path(rides.sparkSession, "pair-distances")), pair)
    return j.select(
        "rental_id", "start_station_id", "end_station_id", "start_date", F.col("duration").cast("double").alias("duration"),
        "distance_km", utc_hour("start_date").cast("double").alias("hour"),
        # 1970-01-01 was a Thursday: (days + 3) mod 7 numbers Monday as 0.
        F.pmod(F.floor(F.unix_seconds("start_date") / 86400) + 3, F.lit(7)).cast("double").alias("weekday"),
        (F.col("start_station_id") == F.col("end_station_id")).cast("double").alias("round_trip"))


def ride_duration_model(rides: DataFrame, stations: DataFrame, holdout_days: int = HOLDOUT_DAYS,
                        max_iter: int = 300, seed: int = 7) -> DataFrame:
    """Predicted duration (seconds) for every resolvable ride with a duration.

    Rides of the last ``holdout_days`` days form the ``test`` split; the
    model learns from the earlier (``train``) rides only.
    """
    feats = ride_features(rides, stations)
    last = feats.agg(F.max("start_date")).first()[0]
    cutoff = last - dt.timedelta(days=holdout_days)
    feats = feats.withColumn("split", F.when(F.col("start_date") < F.lit(cutoff), "train").otherwise("test"))
    assembler = VectorAssembler(inputCols=["distance_km", "hour", "weekday", "round_trip"], outputCol="features")
    # Durations are long-tailed: fit their logarithm, so the back-transformed
    # prediction tracks a typical ride rather than the mean pulled up by rare long hires.
    # A tenth of the training rides tells when further trees stop helping.
    gbt = GBTRegressor(featuresCol="features", labelCol="log_duration", maxIter=max_iter, maxDepth=5, seed=seed,
                       validationIndicatorCol="validation", validationTol=0.001)
    feats = feats.withColumns({"log_duration": F.log("duration"), "validation": F.pmod(F.xxhash64("rental_id"), F.lit(10)) == 0})
    model = Pipeline(stages=[assembler, gbt]).fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    return scored.select("rental_id", "start_station_id", "end_station_id", "start_date", "duration",
                         F.exp("prediction").alias("predicted_duration"), "split")


def station_day_counts(rides: DataFrame, first_forecast: dt.date) -> DataFrame:
    """(station_id, ride_date, rides) without holes: every station on every day of the known rides and of the week after.

    Only rides that start before ``first_forecast`` count. Days without rides
    have 0, those of the coming week null.
    """
    day = F.to_date("start_date")
    known = (rides.where((day < date_lit(first_forecast)) & F.col("start_station_id").isNotNull())
             .groupBy(F.col("start_station_id").alias("station_id"), day.alias("ride_date")).agg(F.count("*").alias("rides")))
    first = known.agg(F.min("ride_date")).first()[0] or first_forecast
    end = first_forecast + dt.timedelta(days=WEEK - 1)
    grid = known.select("station_id").distinct().select("station_id", F.explode(F.sequence(date_lit(first), date_lit(end))).alias("ride_date"))
    counted = grid.join(known, ["station_id", "ride_date"], "left")
    return counted.withColumn("rides", F.when(F.col("ride_date") < date_lit(first_forecast), F.coalesce("rides", F.lit(0))))


def forecast_station_demand(rides: DataFrame, first_forecast: dt.date | str) -> DataFrame:
    """Expected ride starts per station on the seven days from ``first_forecast`` on.

    Every feature of a day lies at least a week back, so all seven days have
    them: the count on the same weekday in each of the last weeks, and the
    station's and the network's daily mean over these weeks. Training days are
    those with a full history; if the rides span less, the forecast is the
    station's mean so far.
    """
    first_forecast = dt.date.fromisoformat(first_forecast) if isinstance(first_forecast, str) else first_forecast
    counts = station_day_counts(rides, first_forecast)
    by_station = Window.partitionBy("station_id").orderBy("ride_date")
    history = by_station.rowsBetween(-WEEK * (DEMAND_WEEKS + 1) + 1, -WEEK)
    same_weekday = [F.lag("rides", WEEK * week).over(by_station) for week in range(1, DEMAND_WEEKS + 1)]
    rows = counts.select("station_id", "ride_date", F.col("rides").cast("double").alias("rides"), F.array(*same_weekday).alias("weeks"),
                         F.avg("rides").over(history).alias("station_mean"), F.count("rides").over(history).alias("days"))
    weekday = F.aggregate("weeks", F.lit(0.0), lambda total, x: total + x) / DEMAND_WEEKS
    rows = rows.withColumn("weekday_mean", weekday).withColumn("last_week", F.col("weeks")[0].cast("double"))
    features = VectorAssembler(inputCols=["station_mean", "weekday_mean", "last_week"], outputCol="features")
    train = rows.where(F.col("rides").isNotNull() & (F.col("days") == WEEK * DEMAND_WEEKS) & F.col("weekday_mean").isNotNull())
    coming = rows.where(F.col("rides").isNull())
    if train.isEmpty():
        expected = F.coalesce("station_mean", F.lit(0.0))
    else:
        model = LinearRegression(featuresCol="features", labelCol="rides", regParam=0.01).fit(features.transform(train))
        coming, expected = model.transform(features.transform(coming)), F.greatest("prediction", F.lit(0.0))
    return coming.select("station_id", "ride_date", expected.alias("predicted_rides"))


def _text_pipeline(num_features: int = 1 << 15) -> list:
    return [
        RegexTokenizer(inputCol="review_text", outputCol="t_tokens", pattern="\\W+", minTokenLength=2),
        RegexTokenizer(inputCol="summary", outputCol="s_tokens", pattern="\\W+", minTokenLength=2),
        StopWordsRemover(inputCol="t_tokens", outputCol="t_clean"),
        StopWordsRemover(inputCol="s_tokens", outputCol="s_clean"),
        HashingTF(inputCol="t_clean", outputCol="t_tf", numFeatures=num_features),
        HashingTF(inputCol="s_clean", outputCol="s_tf", numFeatures=num_features),
        IDF(inputCol="t_tf", outputCol="t_idf"),
        IDF(inputCol="s_tf", outputCol="s_idf"),
        VectorAssembler(inputCols=["t_idf", "s_idf"], outputCol="features"),
    ]


def review_rating_model(staged: DataFrame, scored_dumps: int = 2, reg: float = 0.01,
                        max_iter: int = 300) -> DataFrame:
    """Predicted star rating of each review first sent in the last ``scored_dumps`` dumps.

    Training rows are the distinct (text, summary, rating) of earlier dumps;
    only text and summary are features.
    """
    dates = [r[0] for r in staged.select("dump_date").distinct().orderBy(F.desc("dump_date"))
             .limit(scored_dumps).collect()]
    first_scored = min(dates)
    train = (staged.where(F.col("dump_date") < F.lit(first_scored))
             .select(F.coalesce("review_text", F.lit("")).alias("review_text"),
                     F.coalesce("summary", F.lit("")).alias("summary"), "review_rating").distinct()
             .withColumn("label", F.col("review_rating") - 1))
    # Training ends when the loss settles; the limit is far above what that takes.
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter,
                            regParam=reg, elasticNetParam=0.0)
    model = Pipeline(stages=[*_text_pipeline(), lr]).fit(train)
    keys = ["reviewer_id", "asin", "review_time", "review_text", "summary"]
    first_sent = staged.groupBy(*keys).agg(F.min("dump_date").alias("first_dump"))
    to_score = first_sent.where(F.col("first_dump") >= F.lit(first_scored)).select(
        *keys, F.coalesce("review_text", F.lit("")).alias("__t"), F.coalesce("summary", F.lit("")).alias("__s"))
    scored = model.transform(to_score.select(*keys[:3], F.col("__t").alias("review_text"),
                                             F.col("__s").alias("summary")))
    return scored.select("reviewer_id", "asin", "review_time", (F.col("prediction") + 1).alias("predicted_rating"))


# Jobs over a folder of tables -------------------------------------------------

def ride_duration_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_duration_model(read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "stations"))


def forecast_station_demand_job(spark: SparkSession, data_dir: str, first_forecast: str = "2025-08-25") -> DataFrame:
    """Forecast the week from ``first_forecast`` on from the rides before it."""
    return forecast_station_demand(read_table(spark, data_dir, "rides"), first_forecast)


def review_rating_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_rating_model(stage_reviews(read_table(spark, data_dir, "review_feed")))
