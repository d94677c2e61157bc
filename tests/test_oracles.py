"""Jobs compared with independent DuckDB SQL over the same tables."""

import pytest

from ridgeline.plans import routes, warehouse
from tests.conftest import assert_same_rows


# The product dimension refuses loads with two different rows for one product
# on one date, which the odd-rows copy contains; these run on clean data only.
PRODUCT_DIM_CASES = [
    ("station_distance_matrix", routes.station_distance_matrix_job, routes.STATION_DISTANCE_MATRIX_SQL, ["stations"]),
    ("warehouse_load_counts", warehouse.warehouse_load_counts_job, warehouse.WAREHOUSE_LOAD_COUNTS_SQL,
     ["product_feed", "review_feed"]),
    ("products_per_price_bucket", warehouse.products_per_price_bucket_job, warehouse.PRODUCTS_PER_PRICE_BUCKET_SQL,
     ["product_feed"]),
    ("products_per_category", warehouse.products_per_category_job, warehouse.PRODUCTS_PER_CATEGORY_SQL,
     ["product_feed"]),
    ("current_products_per_category", warehouse.current_products_per_category_job,
     warehouse.CURRENT_PRODUCTS_PER_CATEGORY_SQL, ["product_feed"]),
    ("orphan_reviews", warehouse.orphan_reviews_job, warehouse.ORPHAN_REVIEWS_SQL, ["product_feed", "review_feed"]),
    ("load_dim_product", warehouse.load_dim_product_job, warehouse.LOAD_DIM_PRODUCT_SQL, ["product_feed"]),
    ("product_changes", warehouse.product_changes_job, warehouse.PRODUCT_CHANGES_SQL, ["product_feed"]),
    ("product_price_history", warehouse.product_price_history_job, warehouse.PRODUCT_PRICE_HISTORY_SQL,
     ["product_feed"]),
    ("price_band_changes", warehouse.price_band_changes_job, warehouse.PRICE_BAND_CHANGES_SQL, ["product_feed"]),
    ("dim_product_as_of", warehouse.dim_product_as_of_job, warehouse.DIM_PRODUCT_AS_OF_SQL, ["product_feed"]),
    ("check_version_continuity", warehouse.check_version_continuity_job, warehouse.CHECK_VERSION_CONTINUITY_SQL,
     ["product_feed", "review_feed"]),
]


@pytest.mark.parametrize("name,job,sql,tables", PRODUCT_DIM_CASES, ids=[c[0] for c in PRODUCT_DIM_CASES])
def test_product_dimension_matches_duckdb(spark, sf001, name, job, sql, tables):
    assert_same_rows(job(spark, sf001), sql, sf001, tables)
