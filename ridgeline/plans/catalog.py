"""The product catalogue: related products, products reviewed by the same people, and brands that compete on price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.dates import OPEN_END, date_lit
from ridgeline.operators.graph import connected_components
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.operators.range_join import range_join
from ridgeline.plans.staging import STAGED_REVIEWS_SQL, stage_reviews
from ridgeline.plans.warehouse import LOAD_DIM_PRODUCT_SQL, replay_dim_product
from ridgeline.session import scratch_path
from ridgeline.sources.tables import materialize, read_table

#: Products of one reviewer that are paired with as many others in one join key.
REVIEWER_BLOCK = 256
#: Products with more busy reviewers than this are popular; the others have up to 2 ** 8 combinations of them.
MAX_BUSY_REVIEWERS = 8


def latest_product_rows(product_feed: DataFrame) -> DataFrame:
    """Each product's rows from the latest dump that holds it.

    The latest date per product is a grouped aggregate joined back, so a
    product delivered in many dumps never forms one large window partition.
    """
    p = product_feed.where(F.col("asin").isNotNull())
    latest = p.groupBy("asin").agg(F.max("dump_date").alias("__d"))
    return p.join(latest, (p["asin"] == latest["asin"]) & (p["dump_date"] == latest["__d"]), "left_semi")


def related_edges(rows: DataFrame) -> DataFrame:
    """Undirected edges from a product to every asin in its related lists."""
    others = F.flatten(F.map_values(F.col("related")))
    return rows.select(F.col("asin").alias("a"), F.explode(others).alias("b")).where(F.col("b").isNotNull())


def related_product_components(product_feed: DataFrame) -> DataFrame:
    rows = latest_product_rows(product_feed).select("asin", "related")
    edges = related_edges(rows)
    nodes = rows.select(F.col("asin").alias("node")).union(edges.select(F.col("b").alias("node")))
    labels = connected_components(edges, "a", "b", nodes=nodes)
    return labels.select(F.col("node").alias("asin"), "component")


def shared_reviewers(reviews: DataFrame, block: int = REVIEWER_BLOCK) -> DataFrame:
    """(a, b, shared_reviewers) for all products a < b that at least one reviewer has both reviewed.

    A reviewer of n products makes n * n / 2 pairs. The products of a reviewer
    with more than ``block`` of them are dealt into blocks, and each two blocks
    meet under a key of their own, so no task pairs more than ``block`` products
    with ``block`` others at a time.
    """
    seen = materialize(reviews.select("reviewer_id", "asin").distinct(), scratch_path(reviews.sparkSession, "reviewed-products"))
    active = (seen.groupBy("reviewer_id").agg(F.count("*").alias("n")).where(F.col("n") > block)
              .select("reviewer_id", F.ceil(F.col("n") / block).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (seen.join(bounded_broadcast(active), "reviewer_id", "left")
             .select("reviewer_id", "asin", F.pmod(F.xxhash64("asin"), blocks).alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other")))
    left = dealt.select("reviewer_id", F.col("asin").alias("a"), F.col("own").alias("i"), F.col("other").alias("j"))
    right = dealt.select("reviewer_id", F.col("asin").alias("b"), F.col("other").alias("i"), F.col("own").alias("j"))
    return (left.join(right, ["reviewer_id", "i", "j"]).where(F.col("a") < F.col("b"))
            .groupBy("a", "b").agg(F.count("*").alias("shared_reviewers")))


def busy_reviewers_of(seen: DataFrame, block: int) -> tuple[DataFrame, DataFrame]:
    """(by_busy, products): the rows of reviewers with more than ``block`` products, and their products.

    ``by_busy`` has the columns reviewer_id, asin and blocks. ``products`` has
    asin, popular and busy, the sorted busy reviewers of each product that is
    not popular.
    """
    busy = (seen.groupBy("reviewer_id").agg(F.count("*").alias("n")).where(F.col("n") > block)
            .select("reviewer_id", F.ceil(F.col("n") / block).alias("blocks")))
    by_busy = materialize(seen.join(bounded_broadcast(busy), "reviewer_id"), scratch_path(seen.sparkSession, "busy-reviewers"))
    popular = F.count("*") > MAX_BUSY_REVIEWERS
    products = by_busy.groupBy("asin").agg(popular.alias("popular"), F.sort_array(F.collect_list("reviewer_id")).alias("busy"))
    products = products.withColumn("busy", F.when(~F.col("popular"), F.col("busy")).otherwise(F.array().cast("array<string>")))
    return by_busy, materialize(products, scratch_path(seen.sparkSession, "busy-products"))


def counted_pairs(seen: DataFrame, by_busy: DataFrame, products: DataFrame) -> DataFrame:
    """(a, b, shared_reviewers) for products a < b that share a reviewer who is not busy, or of which one is popular."""
    quiet = (seen.join(by_busy.select("reviewer_id").distinct(), "reviewer_id", "left_anti").join(products, "asin", "left")
             .select("reviewer_id", "asin", F.coalesce("busy", F.array().cast("array<string>")).alias("busy")))
    left, right = (quiet.select("reviewer_id", F.col("asin").alias(end), F.col("busy").alias(f"busy_{end}")) for end in "ab")
    # Busy reviewers of both are added once; popular products have an empty list here and meet through them below.
    by_quiet = left.join(right, "reviewer_id").where("a < b").select("a", "b", F.lit(1).alias("n"), F.size(F.array_intersect("busy_a", "busy_b")).alias("busy"))
    marked = by_busy.join(products.select("asin", "popular"), "asin")
    few = marked.where("popular").select("reviewer_id", F.col("asin").alias("a"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("dealt"))
    others = marked.select("reviewer_id", F.col("asin").alias("b"), "popular", F.pmod(F.xxhash64("asin"), "blocks").alias("dealt"))
    by_popular = (few.join(others, ["reviewer_id", "dealt"]).where("a < b or (a > b and not popular)")
                  .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(1).alias("n"), F.lit(0).alias("busy")))
    return by_quiet.union(by_popular).groupBy("a", "b").agg((F.sum("n") + F.max("busy")).alias("shared_reviewers"))


def partners_by_busy_reviewers(products: DataFrame, top: int) -> DataFrame:
    """(asin, other_asin, shared_reviewers): the best partners of each product by busy reviewers only.

    Products that share the same busy reviewers tie, and ties go to the smaller
    asin. So the first ``top + 1`` products of each combination of busy
    reviewers are enough, one of which may be the product itself.
    """
    def combinations(busy):
        return F.aggregate(busy, F.array(F.array().cast("array<string>")), lambda found, r: F.concat(found, F.transform(found, lambda x: F.array_append(x, r))))

    def best(rows: DataFrame, key: str, *order) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= top + 1).drop("rank")

    own = products.where("not popular")
    parts = own.select(F.col("asin").alias("other_asin"), F.explode(combinations(F.col("busy"))).alias("part")).where(F.size("part") > 0)
    firsts = materialize(best(parts, "part", "other_asin"), scratch_path(products.sparkSession, "first-products"))
    lists = own.select("busy").distinct().select("busy", F.explode(combinations(F.col("busy"))).alias("part"))
    shared = lists.join(firsts, "part").groupBy("busy", "other_asin").agg(F.max(F.size("part")).cast("bigint").alias("shared_reviewers"))
    partners = materialize(best(shared, "busy", F.desc("shared_reviewers"), "other_asin"), scratch_path(products.sparkSession, "busy-partners"))
    return own.join(partners, "busy").where("asin != other_asin").select("asin", "other_asin", "shared_reviewers")


def co_reviewed_products(reviews: DataFrame, top: int = 10, block: int = REVIEWER_BLOCK) -> DataFrame:
    """For every product, the ``top`` products that share most reviewers with it; ties go to the smaller asin.

    A reviewer of n products makes n * n / 2 pairs, so only those with up to
    ``block`` products have all their pairs counted. Pairs that share none but
    busier reviewers are looked up by combinations of these. A pair found both
    ways has its full count in one row and at most that in the other.

    Spark applies the rank limit before and after the shuffle by product, so a
    popular product's partners never meet in one task.
    """
    seen = reviews.select("reviewer_id", "asin").where("reviewer_id is not null and asin is not null").distinct()
    seen = materialize(seen, scratch_path(reviews.sparkSession, "reviewed-products"))
    by_busy, products = busy_reviewers_of(seen, block)
    sides = F.array(F.struct(F.col("a").alias("asin"), F.col("b").alias("other_asin")), F.struct(F.col("b").alias("asin"), F.col("a").alias("other_asin")))
    both = counted_pairs(seen, by_busy, products).select(F.explode(sides).alias("pair"), "shared_reviewers").select("pair.*", "shared_reviewers")
    found = both.unionByName(partners_by_busy_reviewers(products, top))
    rank = F.row_number().over(Window.partitionBy("asin").orderBy(F.desc("shared_reviewers"), "other_asin"))
    once = (found.withColumn("rank", rank).where(F.col("rank") <= 2 * top)
            .groupBy("asin", "other_asin").agg(F.max("shared_reviewers").alias("shared_reviewers")))
    return once.withColumn("rank", rank).where(F.col("rank") <= top).select("asin", "rank", "other_asin", "shared_reviewers")


def co_reviewed_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_reviewed_products(stage_reviews(read_table(spark, data_dir, "review_feed")))


CO_REVIEWED_PRODUCTS_SQL = f"""
WITH seen AS (SELECT DISTINCT reviewer_id, asin FROM ({STAGED_REVIEWS_SQL}) s),
pairs AS (SELECT x.asin, y.asin AS other_asin, count(*) AS shared_reviewers
          FROM seen x JOIN seen y ON x.reviewer_id = y.reviewer_id AND x.asin <> y.asin GROUP BY 1, 2),
ranked AS (SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY shared_reviewers DESC, other_asin) AS INTEGER) AS rank,
                  other_asin, shared_reviewers FROM pairs)
SELECT * FROM ranked WHERE rank <= 10"""


def brand_price_competition(dim_product: DataFrame) -> DataFrame:
    """Per brand and category, its price range and the rival products and brands that sell within it.

    Only current versions count. Products without a brand can be rivals, but
    have no range of their own. Products of one brand, category and price are
    counted before the join, so it grows with different prices only.
    """
    current = dim_product.where(F.col("end_date") == date_lit(OPEN_END))
    ranges = (current.where(F.col("brand").isNotNull()).groupBy("brand", "category")
              .agg(F.count("*").alias("products"), F.min("price").alias("low_price"), F.max("price").alias("high_price")))
    offers = current.groupBy("category", F.col("brand").alias("seller"), "price").agg(F.count("*").alias("n"))
    within = range_join(offers, ranges, "price", "low_price", "high_price", on=["category"])
    rival = ~F.col("seller").eqNullSafe(F.col("brand"))
    # A brand's own products are always within its range, so no range is lost.
    return within.groupBy("brand", "category", "products", "low_price", "high_price").agg(
        F.coalesce(F.sum(F.when(rival, F.col("n"))), F.lit(0)).alias("rival_products"),
        F.count_distinct(F.when(rival, F.col("seller"))).alias("rival_brands"))


def brand_price_competition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_price_competition(replay_dim_product(spark, read_table(spark, data_dir, "product_feed")))


BRAND_PRICE_COMPETITION_SQL = f"""
WITH p AS (SELECT asin, brand, category, price FROM ({LOAD_DIM_PRODUCT_SQL}) d WHERE end_date = DATE '2100-01-01'),
r AS (SELECT brand, category, count(*) AS products, min(price) AS low_price, max(price) AS high_price
      FROM p WHERE brand IS NOT NULL GROUP BY 1, 2)
SELECT r.brand, r.category, r.products, r.low_price, r.high_price, count(p.asin) AS rival_products, count(DISTINCT p.brand) AS rival_brands
FROM r LEFT JOIN p ON p.category IS NOT DISTINCT FROM r.category AND p.brand IS DISTINCT FROM r.brand
                  AND p.price BETWEEN r.low_price AND r.high_price
GROUP BY 1, 2, 3, 4, 5"""


def related_product_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return related_product_components(read_table(spark, data_dir, "product_feed"))
