import datetime as dt

from pyspark.sql import functions as F

from ridgeline.plans import models, routes
from ridgeline.plans.staging import stage_reviews
from ridgeline.sources.dumps import parse_dump_lines


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_review_rating_model_beats_majority_class(spark, sf001):
    staged = stage_reviews(spark.read.parquet(f"{sf001}/review_feed.parquet"))
    scored = models.review_rating_model(staged)
    truth = staged.select("reviewer_id", "asin", "review_time", "review_rating").distinct()
    j = scored.join(truth, ["reviewer_id", "asin", "review_time"])
    acc = j.agg(F.avg((F.col("predicted_rating") == F.col("review_rating")).cast("double"))).first()[0]
    first_scored = sorted(r[0] for r in staged.select("dump_date").distinct().collect())[-2]
    train = staged.where(F.col("dump_date") < F.lit(first_scored)).select(
        "review_text", "summary", "review_rating").distinct()
    majority = train.groupBy("review_rating").count().orderBy(F.desc("count")).first()["review_rating"]
    base = j.agg(F.avg((F.col("review_rating") == majority).cast("double"))).first()[0]
    assert acc >= base + 0.10
    assert {r[0] for r in scored.select("predicted_rating").distinct().collect()} <= {1.0, 2.0, 3.0, 4.0, 5.0}


def test_ride_duration_model_no_worse_than_median(spark, sf001):
    p = models.ride_duration_model(spark.read.parquet(f"{sf001}/rides.parquet"),
                                   spark.read.parquet(f"{sf001}/stations.parquet"), max_iter=10).cache()
    median = p.where("split = 'train'").approxQuantile("duration", [0.5], 0.0)[0]
    test = p.where("split = 'test'")
    mae = test.agg(F.avg(F.abs(F.col("duration") - F.col("predicted_duration")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("duration") - F.lit(median)))).first()[0]
    assert test.count() > 0 and mae <= base * 1.05


def test_route_report_plan_broadcasts_and_stays_in_the_jvm(spark, sf001):
    rep = routes.route_report(spark.read.parquet(f"{sf001}/rides.parquet"),
                              spark.read.parquet(f"{sf001}/stations.parquet"))
    text = plan_text(rep)
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    formatted = rep._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    # The ride scan reads only the two station columns, with null filters pushed down.
    assert "ReadSchema: struct<end_station_id:bigint,start_station_id:bigint>" in formatted
    assert "PushedFilters: [IsNotNull(start_station_id), IsNotNull(end_station_id)]" in formatted


def test_dump_parsing_uses_one_arrow_udf(spark, sf001):
    text = plan_text(parse_dump_lines(spark.read.parquet(f"{sf001}/dump_lines.parquet")))
    assert text.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in text


def test_slice_bounds_reach_the_scan(spark, sf001):
    from ridgeline.plans.dumps import slice_lines
    df = slice_lines(spark.read.parquet(f"{sf001}/dump_lines.parquet"), 100, 500)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters" in text and "GreaterThan(line_no,100)" in text
