import datetime as dt
import json

from ridgeline.plans import dumps, refresh, warehouse as W


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=lambda t: tuple(map(repr, t)))


def test_daily_refresh_matches_one_pass_loads_and_reruns_are_harmless(spark, sf001, tmp_path):
    products = spark.read.parquet(f"{sf001}/product_feed.parquet")
    reviews = spark.read.parquet(f"{sf001}/review_feed.parquet")
    wh, history = str(tmp_path / "wh"), str(tmp_path / "history")
    dates = refresh.dump_dates(products, reviews)
    for d in dates:
        refresh.refresh_warehouse(spark, products, reviews, wh, d)
    refresh.load_history(spark, products, reviews, history)
    no_ids = [c for c in W.FACT_COLUMNS if c != "product_review_id"]
    want = {"dim_product": _rows(W.replay_dim_product(spark, products), W.DIM_PRODUCT_COLUMNS),
            "dim_reviewer": _rows(W.replay_dim_reviewer(spark, reviews), W.DIM_REVIEWER_COLUMNS),
            "fact_product_reviews": _rows(W.replay_review_facts(spark, reviews), no_ids)}
    columns = {"dim_product": W.DIM_PRODUCT_COLUMNS, "dim_reviewer": W.DIM_REVIEWER_COLUMNS, "fact_product_reviews": no_ids}

    def check(store):
        for table, rows in want.items():
            assert _rows(refresh.read_current(spark, store, table), columns[table]) == rows
        ids = [r[0] for r in refresh.read_current(spark, store, "fact_product_reviews").select("product_review_id").collect()]
        assert len(ids) == len(set(ids))

    check(wh)
    check(history)
    # Running a day again, be it a past one, changes nothing.
    refresh.refresh_warehouse(spark, products, reviews, wh, dates[2])
    check(wh)


def test_adjacent_slices_rebuild_each_file(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/dump_lines.parquet")
    total = lines.count()
    parts = [dumps.slice_lines(lines, off, 37) for off in range(0, 400, 37)]
    rebuilt = parts[0]
    for p in parts[1:]:
        rebuilt = rebuilt.union(p)
    assert rebuilt.count() == total
    assert rebuilt.exceptAll(lines).count() == 0
