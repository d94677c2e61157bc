"""Bike-route jobs: station lookup, route report and ride statistics.

The heavy input is ``rides``; ``stations`` is a small lookup that does not
grow with the rides. Every job aggregates rides before it touches
coordinates, so the geodesic formula runs once per station pair rather than
once per ride, and station lookups are size-checked broadcast joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeline.functions.geodesic import with_geodesic_km
from ridgeline.operators.graph import pagerank
from ridgeline.operators.joins import bounded_broadcast
from ridgeline.session import scratch_path
from ridgeline.sources.tables import read_table

SECONDS_PER_DAY = 86400


def resolve_stations(stations: DataFrame) -> DataFrame:
    """One usable point per station id.

    A row is usable when latitude and longitude are finite, |lat| <= 90 and
    |lon| <= 180. Of several usable rows for one id, the one with the
    smallest latitude, then longitude, wins (a deterministic choice).
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = (lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
          & (F.abs(lat) <= 90) & (F.abs(lon) <= 180))
    return (stations.where(ok & F.col("id").isNotNull())
            .groupBy("id").agg(F.min(F.struct(lat.alias("latitude"), lon.alias("longitude"))).alias("p"))
            .select("id", "p.latitude", "p.longitude"))


def _points(stations: DataFrame) -> DataFrame:
    return bounded_broadcast(resolve_stations(stations))


def _with_pair_points(pairs: DataFrame, points: DataFrame, start: str, end: str) -> DataFrame:
    s = points.select(F.col("id").alias("__sid"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    e = points.select(F.col("id").alias("__eid"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    return (pairs.join(s, F.col(start) == F.col("__sid")).join(e, F.col(end) == F.col("__eid"))
            .drop("__sid", "__eid"))


def route_counts(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides per ordered (start, end) pair of resolvable stations, with both points.

    Rides are counted per pair first (map-side partial aggregation absorbs a
    hot station); only then are the pairs joined to the broadcast station
    points, which drops pairs with a null or unknown station.
    """
    pairs = (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("num_of_rides")))
    return _with_pair_points(pairs, _points(stations), "start_station_id", "end_station_id")


def measure_routes(counted: DataFrame) -> DataFrame:
    """Report rows from counted pairs: one geodesic per pair, times its rides."""
    measured = with_geodesic_km(counted, "lat1", "lon1", "lat2", "lon2")
    return measured.select(
        "start_station_id", F.col("end_station_id").alias("stop_station_id"), "num_of_rides",
        (F.col("num_of_rides") * F.col("distance_km")).alias("total_distance"))


def route_report(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Ride count and total geodesic km per ordered (start, end) station pair.

    Rides whose start or end station is null or has no usable point are left
    out of both totals; round trips count with distance 0. Each pair is
    measured once, whatever its number of rides.
    """
    return measure_routes(route_counts(rides, stations))


def route_lines(report: DataFrame) -> DataFrame:
    """The report as text lines ``start,stop,rides,km`` (no header)."""
    return report.select(F.concat_ws(",", "start_station_id", "stop_station_id", "num_of_rides",
                                     F.col("total_distance").cast("string")).alias("value"))


def write_route_lines(report: DataFrame, output_dir: str) -> None:
    """Write the report as unordered text shards to ``output_dir``."""
    route_lines(report).write.mode("overwrite").text(output_dir)


def read_route_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    parts = F.split(F.col("value"), ",")
    return spark.read.text(output_dir).select(
        parts[0].cast("bigint").alias("start_station_id"), parts[1].cast("bigint").alias("stop_station_id"),
        parts[2].cast("bigint").alias("num_of_rides"), parts[3].cast("double").alias("total_distance"))


def unresolved_rides(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Rides the route report leaves out, with the first reason that applies."""
    ids = _points(stations).select("id")
    r = (rides.select("rental_id", "start_station_id", "end_station_id")
         .join(ids.select(F.col("id").alias("__s")), F.col("start_station_id") == F.col("__s"), "left")
         .join(ids.select(F.col("id").alias("__e")), F.col("end_station_id") == F.col("__e"), "left"))
    reason = (F.when(F.col("start_station_id").isNull(), "start_null")
              .when(F.col("end_station_id").isNull(), "end_null")
              .when(F.col("__s").isNull(), "start_unknown")
              .when(F.col("__e").isNull(), "end_unknown"))
    return (r.select("rental_id", "start_station_id", "end_station_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def pair_distances(rides: DataFrame, stations: DataFrame, path: str | None = None) -> DataFrame:
    """Geodesic km of every distinct resolvable (start, end) pair among the rides.

    The pair table is bounded by the square of the number of stations,
    whatever the number of rides. With ``path`` it is written there once so
    that callers can size-check and reuse it without recomputing.
    """
    pairs = (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .select("start_station_id", "end_station_id").distinct())
    measured = with_geodesic_km(_with_pair_points(pairs, _points(stations), "start_station_id", "end_station_id"),
                                "lat1", "lon1", "lat2", "lon2").select("start_station_id", "end_station_id",
                                                                       "distance_km")
    if path:
        measured.write.mode("overwrite").parquet(path)
        return measured.sparkSession.read.parquet(path)
    return measured


def ride_distances(rides: DataFrame, stations: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Geodesic km of every resolvable ride (copies of a rental kept).

    Each distinct station pair is measured once; the pair table is then
    broadcast (after a row-count check) to the ride scan, so rides are read
    twice but never shuffled and the formula never runs per ride.
    """
    work_dir = work_dir or scratch_path(rides.sparkSession, "pair-distances")
    km = bounded_broadcast(pair_distances(rides, stations, work_dir))
    r = rides.select("rental_id", "start_station_id", "end_station_id")
    return r.join(km, ["start_station_id", "end_station_id"]).select(
        "rental_id", "start_station_id", "end_station_id", "distance_km")


def station_distance_matrix(stations: DataFrame) -> DataFrame:
    """Distance between every ordered pair of distinct usable stations.

    The output is quadratic in the number of stations by definition. Each
    unordered pair is measured once and mirrored, so (a, b) and (b, a) agree
    exactly.
    """
    pts = resolve_stations(stations)
    a = pts.select(F.col("id").alias("from_id"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    b = bounded_broadcast(pts.select(F.col("id").alias("to_id"), F.col("latitude").alias("lat2"),
                                     F.col("longitude").alias("lon2")))
    half = with_geodesic_km(a.join(b, F.col("from_id") < F.col("to_id")), "lat1", "lon1", "lat2", "lon2")
    half = half.select("from_id", "to_id", "distance_km")
    return half.union(half.select(F.col("to_id").alias("from_id"), F.col("from_id").alias("to_id"), "distance_km"))


def top_routes(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with most rides; ties by start then stop id."""
    order = [F.desc("num_of_rides"), F.asc("start_station_id"), F.asc("stop_station_id")]
    top = report.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "start_station_id", "stop_station_id", "num_of_rides", "total_distance")


def station_flows(rides: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station, from one aggregate."""
    dep = rides.where(F.col("start_station_id").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = rides.where(F.col("end_station_id").isNotNull()).select(
        F.col("end_station_id").alias("station_id"), F.lit(0).alias("d"), F.lit(1).alias("a"))
    g = dep.union(arr).groupBy("station_id").agg(F.sum("d").cast("bigint").alias("departures"),
                                                 F.sum("a").cast("bigint").alias("arrivals"))
    return g.select("station_id", "departures", "arrivals", (F.col("departures") - F.col("arrivals")).alias("net"))


def round_trips_per_station(rides: DataFrame) -> DataFrame:
    return (rides.where(F.col("start_station_id").isNotNull() & (F.col("start_station_id") == F.col("end_station_id")))
            .groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("round_trips")))


def utc_date(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: str) -> F.Column:
    return (F.pmod(F.unix_seconds(F.col(ts)), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def rides_per_station_day(rides: DataFrame) -> DataFrame:
    return (rides.where(F.col("start_station_id").isNotNull())
            .groupBy(utc_date("start_date").alias("ride_date"), F.col("start_station_id").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("rides")))


def rides_per_hour_of_day(rides: DataFrame) -> DataFrame:
    return (rides.groupBy(utc_hour("start_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides"), F.avg(F.col("duration").cast("double")).alias("avg_duration")))


def bike_usage(rides: DataFrame) -> DataFrame:
    return rides.groupBy("bike_id").agg(
        F.count(F.lit(1)).alias("hires"), F.sum("duration").cast("bigint").alias("total_seconds"),
        F.min("start_date").alias("first_start"), F.max("start_date").alias("last_start"))


def single_hires(rides: DataFrame) -> DataFrame:
    """Each hire once: of its copies the first by start date, bike, stations and end date, nulls last."""
    fields = ["start_date", "bike_id", "start_station_id", "end_station_id", "end_date"]
    order = F.struct(*[c for f in fields for c in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))])
    return rides.groupBy("rental_id").agg(F.min(order).alias("hire")).select("rental_id", *[f"hire.{f}" for f in fields])


def bikes_needed_per_station(rides: DataFrame) -> DataFrame:
    """Bikes and free docks that each station needs at midnight (UTC) to get through each day of its own.

    Hires take a bike at their start and a dock at their end. What a station needs
    is the largest lead of departures over arrivals during the day, and the
    reverse for docks; events of the same instant offset each other.
    """
    departure = F.struct(F.col("start_station_id").alias("station_id"), F.col("start_date").alias("moment"), F.lit(1).alias("taken"))
    arrival = F.struct(F.col("end_station_id").alias("station_id"), F.col("end_date").alias("moment"), F.lit(0).alias("taken"))
    events = single_hires(rides).select(F.inline(F.array(departure, arrival))).where("station_id is not null and moment is not null")
    moments = events.groupBy("station_id", utc_date("moment").alias("day"), "moment").agg(
        F.sum("taken").alias("departures"), F.sum(1 - F.col("taken")).alias("arrivals"))
    so_far = Window.partitionBy("station_id", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    lead = F.sum(F.col("departures") - F.col("arrivals")).over(so_far)
    return moments.withColumn("lead", lead).groupBy("station_id", "day").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.greatest(F.max("lead"), F.lit(0)).alias("bikes_needed"), F.greatest(-F.min("lead"), F.lit(0)).alias("docks_needed"))


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Hires that start at another station than the bike's previous hire ended, so someone moved the bike.

    A hire without the station in question is not compared.
    """
    hires = single_hires(rides)
    w = Window.partitionBy("bike_id").orderBy("start_date", "rental_id")
    moves = hires.where(F.col("bike_id").isNotNull()).select(
        "rental_id", "bike_id", F.lag("end_station_id").over(w).alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"), F.lag("end_date").over(w).alias("left_at"),
        F.col("start_date").alias("found_at"))
    return moves.where(F.col("from_station_id") != F.col("to_station_id"))


def station_pair_usage_by_hour(rides: DataFrame) -> DataFrame:
    """Rides per ordered station pair and UTC hour of the day."""
    return (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
            .groupBy("start_station_id", "end_station_id", utc_hour("start_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides")))


def route_speed(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Average km/h per route pair over rides with a positive duration."""
    timed = F.col("duration").isNotNull() & (F.col("duration") > 0)
    pairs = (rides.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
             .groupBy("start_station_id", "end_station_id")
             .agg(F.count(F.when(timed, 1)).alias("rides_timed"),
                  F.sum(F.when(timed, F.col("duration"))).alias("secs")))
    measured = with_geodesic_km(_with_pair_points(pairs, _points(stations), "start_station_id", "end_station_id"),
                                "lat1", "lon1", "lat2", "lon2")
    speed = F.when(F.col("rides_timed") > 0,
                   F.col("rides_timed") * F.col("distance_km") / (F.col("secs") / 3600.0))
    return measured.select("start_station_id", F.col("end_station_id").alias("stop_station_id"),
                           "rides_timed", speed.alias("avg_speed_kmh"))


def approx_ride_distance_quantiles(distances: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ride distance from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so the rank error is at most N / accuracy whatever N is.
    """
    qs = list(quantiles)
    agg = distances.agg(F.percentile_approx("distance_km", qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "distance_km")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("quantile"), "distance_km")


def approx_busiest_stations(rides: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations starting at least ``share`` of all rides, with their ride count.

    Counts per station are exact: a grouped count with map-side partial
    aggregation whose output is bounded by the number of stations, so it is
    as cheap as a frequency sketch and carries no estimation error.
    """
    counts = (rides.where(F.col("start_station_id").isNotNull())
              .groupBy(F.col("start_station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("total", total).where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("station_id", F.col("n").cast("double").alias("est_rides")))


def station_rank(report: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of stations over the ride graph, edges weighted by ride counts."""
    ranks = pagerank(report, src="start_station_id", dst="stop_station_id", weight="num_of_rides",
                     damping=damping)
    return ranks.select(F.col("node").alias("station_id"), "rank")


# Jobs over a folder of tables -------------------------------------------------

def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def resolve_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_stations(_stations(spark, data_dir))


def route_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute the route report, write it as text lines and return what was written."""
    out = output_dir or scratch_path(spark, "route-report")
    write_route_lines(route_report(_rides(spark, data_dir), _stations(spark, data_dir)), out)
    return read_route_lines(spark, out)


def unresolved_rides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unresolved_rides(_rides(spark, data_dir), _stations(spark, data_dir))


def ride_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ride_distances(_rides(spark, data_dir), _stations(spark, data_dir))


def station_distance_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_distance_matrix(_stations(spark, data_dir))


def top_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pairs; only those ten are measured."""
    counted = route_counts(_rides(spark, data_dir), _stations(spark, data_dir))
    order = [F.desc("num_of_rides"), F.asc("start_station_id"), F.asc("end_station_id")]
    return top_routes(measure_routes(counted.orderBy(*order).limit(10)))


def station_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_flows(_rides(spark, data_dir))


def round_trips_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trips_per_station(_rides(spark, data_dir))


def rides_per_station_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_per_station_day(_rides(spark, data_dir))


def rides_per_hour_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_per_hour_of_day(_rides(spark, data_dir))


def bike_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_usage(_rides(spark, data_dir))


def bikes_needed_per_station_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bikes_needed_per_station(_rides(spark, data_dir))


def bike_relocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_relocations(_rides(spark, data_dir))


def station_pair_usage_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_pair_usage_by_hour(_rides(spark, data_dir))


def station_pair_distance_table_job(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Store the distances of all ridden station pairs at ``table_path`` for other jobs, and return them."""
    return pair_distances(_rides(spark, data_dir), _stations(spark, data_dir),
                          table_path or scratch_path(spark, "station-pair-distances"))


def route_speed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_speed(_rides(spark, data_dir), _stations(spark, data_dir))


def approx_ride_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ride_distance_quantiles(ride_distances(_rides(spark, data_dir), _stations(spark, data_dir)))


def approx_busiest_stations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_busiest_stations(_rides(spark, data_dir))


def station_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the pairs of the route report; ride counts suffice, no distances."""
    counted = route_counts(_rides(spark, data_dir), _stations(spark, data_dir))
    return station_rank(counted.withColumnRenamed("end_station_id", "stop_station_id"))


# Expected-result SQL (DuckDB, over tables registered as views under their names) ----

USABLE_STATIONS_SQL = """
SELECT id, latitude, longitude FROM (
  SELECT id, latitude, longitude,
         row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) AS rn
  FROM stations
  WHERE id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND abs(latitude) <= 90 AND abs(longitude) <= 180) s
WHERE rn = 1"""

RESOLVE_STATIONS_SQL = USABLE_STATIONS_SQL

UNRESOLVED_RIDES_SQL = f"""
WITH pts AS ({USABLE_STATIONS_SQL})
SELECT * FROM (
  SELECT r.rental_id, r.start_station_id, r.end_station_id,
         CASE WHEN r.start_station_id IS NULL THEN 'start_null'
              WHEN r.end_station_id IS NULL THEN 'end_null'
              WHEN s.id IS NULL THEN 'start_unknown'
              WHEN e.id IS NULL THEN 'end_unknown' END AS reason
  FROM rides r
  LEFT JOIN pts s ON r.start_station_id = s.id
  LEFT JOIN pts e ON r.end_station_id = e.id) x
WHERE reason IS NOT NULL"""

STATION_FLOWS_SQL = """
SELECT station_id, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals, (sum(d) - sum(a))::BIGINT AS net
FROM (SELECT start_station_id AS station_id, 1 AS d, 0 AS a FROM rides WHERE start_station_id IS NOT NULL
      UNION ALL
      SELECT end_station_id, 0, 1 FROM rides WHERE end_station_id IS NOT NULL) f
GROUP BY station_id"""

ROUND_TRIPS_PER_STATION_SQL = """
SELECT start_station_id AS station_id, count(*) AS round_trips
FROM rides WHERE start_station_id IS NOT NULL AND start_station_id = end_station_id
GROUP BY 1"""

RIDES_PER_STATION_DAY_SQL = """
SELECT CAST(start_date AT TIME ZONE 'UTC' AS DATE) AS ride_date, start_station_id AS station_id, count(*) AS rides
FROM rides WHERE start_station_id IS NOT NULL GROUP BY 1, 2"""

RIDES_PER_HOUR_OF_DAY_SQL = """
SELECT CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS rides,
       avg(CAST(duration AS DOUBLE)) AS avg_duration
FROM rides GROUP BY 1"""

BIKE_USAGE_SQL = """
SELECT bike_id, count(*) AS hires, sum(duration)::BIGINT AS total_seconds,
       min(start_date) AS first_start, max(start_date) AS last_start
FROM rides GROUP BY bike_id"""


def _vincenty_sql(source: str, iterations: int = 20) -> tuple[str, str]:
    """CTE text computing ``km`` for rows of ``source`` (with lat1, lon1, lat2,
    lon2), one CTE per step of Vincenty's inverse method; returns (ctes, last)."""
    f = "(1.0 / 298.257223563)"
    a, b = "6378137.0", f"(6378137.0 * (1 - {f}))"
    ctes = [
        f"v_u AS (SELECT *, atan((1 - {f}) * tan(radians(lat1))) AS u1, atan((1 - {f}) * tan(radians(lat2))) AS u2, "
        f"radians(lon2 - lon1) AS big_l FROM {source})",
        "v_0 AS (SELECT *, sin(u1) AS su1, cos(u1) AS cu1, sin(u2) AS su2, cos(u2) AS cu2, big_l AS lam0 FROM v_u)",
    ]
    prev = "v_0"
    for i in range(1, iterations + 2):
        lam = f"lam{i - 1}"
        ctes.append(f"v_{i}a AS (SELECT *, sqrt(power(cu2 * sin({lam}), 2) + power(cu1 * su2 - su1 * cu2 * cos({lam}), 2)) "
                    f"AS ss{i}, su1 * su2 + cu1 * cu2 * cos({lam}) AS cs{i} FROM {prev})")
        ctes.append(f"v_{i}b AS (SELECT *, atan2(ss{i}, cs{i}) AS sig{i}, "
                    f"CASE WHEN ss{i} = 0 THEN 0.0 ELSE cu1 * cu2 * sin({lam}) / ss{i} END AS sa{i} FROM v_{i}a)")
        ctes.append(f"v_{i}c AS (SELECT *, 1 - sa{i} * sa{i} AS c2a{i} FROM v_{i}b)")
        ctes.append(f"v_{i}d AS (SELECT *, CASE WHEN c2a{i} = 0 THEN 0.0 ELSE cs{i} - 2 * su1 * su2 / c2a{i} END "
                    f"AS c2sm{i}, {f} / 16 * c2a{i} * (4 + {f} * (4 - 3 * c2a{i})) AS cc{i} FROM v_{i}c)")
        ctes.append(f"v_{i}e AS (SELECT *, big_l + (1 - cc{i}) * {f} * sa{i} * (sig{i} + cc{i} * ss{i} * "
                    f"(c2sm{i} + cc{i} * cs{i} * (-1 + 2 * c2sm{i} * c2sm{i}))) AS lam{i} FROM v_{i}d)")
        prev = f"v_{i}e"
    n = iterations + 1   # the last pass uses sigma terms from lambda of the previous iteration
    ctes.append(f"v_end AS (SELECT *, c2a{n} * ({a} * {a} - {b} * {b}) / ({b} * {b}) AS usq FROM {prev})")
    ctes.append("v_ab AS (SELECT *, 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))) AS big_a, "
                "usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))) AS big_b FROM v_end)")
    ctes.append(
        f"v_km AS (SELECT *, CASE WHEN (lat1 = lat2 AND lon1 = lon2) OR ss{n} = 0 THEN 0.0 ELSE "
        f"{b} * big_a * (sig{n} - big_b * ss{n} * (c2sm{n} + big_b / 4 * (cs{n} * (-1 + 2 * c2sm{n} * c2sm{n}) "
        f"- big_b / 6 * c2sm{n} * (-3 + 4 * ss{n} * ss{n}) * (-3 + 4 * c2sm{n} * c2sm{n})))) / 1000.0 END AS km "
        f"FROM v_ab)")
    return ",\n".join(ctes), "v_km"


def _pair_km_sql() -> str:
    ctes, last = _vincenty_sql("v_pairs")
    return f"""
pts AS ({USABLE_STATIONS_SQL}),
v_pairs AS (
  SELECT p.start_station_id, p.end_station_id, s.latitude AS lat1, s.longitude AS lon1,
         e.latitude AS lat2, e.longitude AS lon2
  FROM (SELECT DISTINCT start_station_id, end_station_id FROM rides
        WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL) p
  JOIN pts s ON p.start_station_id = s.id JOIN pts e ON p.end_station_id = e.id),
{ctes},
pair_km AS (SELECT start_station_id, end_station_id, km FROM {last})"""


RIDE_DISTANCES_SQL = f"""
WITH {_pair_km_sql()}
SELECT r.rental_id, r.start_station_id, r.end_station_id, k.km AS distance_km
FROM rides r JOIN pair_km k ON r.start_station_id = k.start_station_id AND r.end_station_id = k.end_station_id"""

ROUTE_REPORT_SQL = f"""
WITH {_pair_km_sql()}
SELECT r.start_station_id, r.end_station_id AS stop_station_id, count(*) AS num_of_rides,
       sum(k.km) AS total_distance
FROM rides r JOIN pair_km k ON r.start_station_id = k.start_station_id AND r.end_station_id = k.end_station_id
GROUP BY 1, 2"""

TOP_ROUTES_SQL = f"""
WITH rep AS ({ROUTE_REPORT_SQL})
SELECT CAST(row_number() OVER (ORDER BY num_of_rides DESC, start_station_id, stop_station_id) AS INTEGER) AS rank,
       start_station_id, stop_station_id, num_of_rides, total_distance
FROM rep ORDER BY num_of_rides DESC, start_station_id, stop_station_id LIMIT 10"""

ROUTE_SPEED_SQL = f"""
WITH {_pair_km_sql()}
SELECT r.start_station_id, r.end_station_id AS stop_station_id,
       count(*) FILTER (WHERE r.duration > 0) AS rides_timed,
       CASE WHEN count(*) FILTER (WHERE r.duration > 0) > 0
            THEN sum(k.km) FILTER (WHERE r.duration > 0) / (sum(r.duration) FILTER (WHERE r.duration > 0) / 3600.0)
       END AS avg_speed_kmh
FROM rides r JOIN pair_km k ON r.start_station_id = k.start_station_id AND r.end_station_id = k.end_station_id
GROUP BY 1, 2"""


def _matrix_sql() -> str:
    ctes, last = _vincenty_sql("v_pairs")
    return f"""
WITH pts AS ({USABLE_STATIONS_SQL}),
v_pairs AS (SELECT a.id AS from_id, b.id AS to_id, a.latitude AS lat1, a.longitude AS lon1,
                   b.latitude AS lat2, b.longitude AS lon2
            FROM pts a JOIN pts b ON a.id <> b.id),
{ctes}
SELECT from_id, to_id, km AS distance_km FROM {last}"""


STATION_DISTANCE_MATRIX_SQL = _matrix_sql()

BIKES_NEEDED_PER_STATION_SQL = """
WITH hires AS (
  SELECT * FROM rides QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY start_date NULLS LAST, bike_id NULLS LAST,
    start_station_id NULLS LAST, end_station_id NULLS LAST, end_date NULLS LAST) = 1),
events AS (
  SELECT start_station_id AS station_id, start_date AS moment, 1 AS d, 0 AS a FROM hires
  UNION ALL SELECT end_station_id, end_date, 0, 1 FROM hires),
leads AS (
  SELECT station_id, CAST(moment AS DATE) AS day, d, a,
         sum(d - a) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment RANGE UNBOUNDED PRECEDING) AS lead
  FROM events WHERE station_id IS NOT NULL AND moment IS NOT NULL)
SELECT station_id, day, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       greatest(max(lead), 0)::BIGINT AS bikes_needed, greatest(-min(lead), 0)::BIGINT AS docks_needed
FROM leads GROUP BY 1, 2"""
