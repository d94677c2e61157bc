"""Geodesic distance on the WGS-84 ellipsoid as a Spark SQL expression chain.

Vincenty's inverse method (Survey Review, 1975), unrolled into a fixed number
of iterations. Each step is one nested ``SELECT`` adding a few columns, and
the whole chain goes to ``spark.sql`` as one statement over the input
DataFrame: Spark analyzes it once (building it projection by projection
through the DataFrame API costs one analysis per step), the projections stay
inside whole-stage code generation, and the plan grows linearly with the
number of iterations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)

ITERATIONS = 6
TOLERANCE = 1e-12


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


#: Halvings of the starting azimuth's range; more would not change a double.
HALVINGS = 60


def _bind(name: str, values: dict[str, str], body: str) -> str:
    """``body`` with the named values bound to fields of ``name``, each computed once."""
    fields = ", ".join(f"'{key}', {value}" for key, value in values.items())
    return f"transform(array(named_struct({fields})), {name} -> {body})[0]"


def _far_apart_km(u1: str, u2: str, big_l: str) -> str:
    """SQL for the distance in km of nearly antipodal points, where Vincenty's iteration does not settle.

    Every geodesic that leaves the first point reaches the second one's
    latitude at some longitude, which grows with the starting azimuth. The
    azimuth that meets the second point is found by halving its range. The
    points are ordered and mirrored so that the first lies farther from the
    equator, south of it. The chain runs only for rows that need it.
    """
    f, b = WGS84_F, WGS84_B

    def along(azimuth: str, result: str) -> str:
        course = {"s": f"p.cu1 * sin({azimuth})", "k": f"p.cu1 * cos({azimuth})"}
        ahead = {"s": "g.s", "k": "g.k", "m": "sqrt(greatest(g.k * g.k + p.cu2 * p.cu2 - p.cu1 * p.cu1, 0D))", "c2a": "1 - g.s * g.s"}
        arcs = {"s": "h.s", "c2a": "h.c2a", "start": "atan2(p.su1, h.k)", "stop": "atan2(p.su2, h.m)",
                "turn": "atan2(h.s * p.su2, h.m) - atan2(h.s * p.su1, h.k)", "c": f"{f!r} / 16 * h.c2a * (4 + {f!r} * (4 - 3 * h.c2a))"}
        span = {"s": "q.s", "c2a": "q.c2a", "turn": "q.turn", "c": "q.c", "arc": "q.stop - q.start", "mid": "cos(q.stop + q.start)"}
        return _bind("g", course, _bind("h", ahead, _bind("q", arcs, _bind("r", span, result))))

    longitude = (f"r.turn - (1 - r.c) * {f!r} * r.s * (r.arc + r.c * sin(r.arc) * (r.mid + r.c * cos(r.arc) * (2 * r.mid * r.mid - 1)))")
    series = {"a": "1 + v.w / 16384 * (4096 + v.w * (-768 + v.w * (320 - 175 * v.w)))", "b": "v.w / 1024 * (256 + v.w * (-128 + v.w * (74 - 47 * v.w)))"}
    km = (f"{b!r} / 1000 * z.a * (r.arc - z.b * sin(r.arc) * (r.mid + z.b / 4 * (cos(r.arc) * (2 * r.mid * r.mid - 1) "
          f"- z.b / 6 * r.mid * (4 * pow(sin(r.arc), 2) - 3) * (4 * r.mid * r.mid - 3))))")
    km = _bind("v", {"w": f"r.c2a * {(WGS84_A ** 2 - b * b) / (b * b)!r}"}, _bind("z", series, km))
    middle = "(x.low + x.high) / 2"
    halved = (f"aggregate(sequence(1, {HALVINGS}), named_struct('low', 0D, 'high', {math.pi!r}D), (x, i) -> "
              f"if({along(middle, longitude)} < p.l, named_struct('low', {middle}, 'high', x.high), named_struct('low', x.low, 'high', {middle})))")
    first = f"abs({u1}) >= abs({u2})"
    # Spark's atan2 knows no negative zero, so a point on the equator counts as just south of it.
    ends = {"u1": f"-greatest(abs({u1}), abs({u2}), 1e-16D)", "l": f"abs(atan2(sin({big_l}), cos({big_l})))",
            "u2": f"if({first}, if({u1} < 0, {u2}, -{u2}), if({u2} < 0, {u1}, -{u1}))"}
    known = {"l": "e.l", "su1": "sin(e.u1)", "cu1": "cos(e.u1)", "su2": "sin(e.u2)", "cu2": "cos(e.u2)"}
    return _bind("e", ends, _bind("p", known, _bind("o", {"azimuth": f"{halved}.low"}, along("o.azimuth", km))))


def geodesic_sql(columns: list[str], lat1: str, lon1: str, lat2: str, lon2: str, out: str = "distance_km",
                 iterations: int = ITERATIONS) -> str:
    """The SQL text computing ``out`` over ``{df}`` (a DataFrame parameter)."""
    f, b = WGS84_F, WGS84_B
    rad = math.pi / 180.0
    la1, lo1, la2, lo2 = _q(lat1), _q(lon1), _q(lat2), _q(lon2)
    q = (f"SELECT *, atan({1 - f!r} * tan({la1} * {rad!r})) AS __u1, atan({1 - f!r} * tan({la2} * {rad!r})) AS __u2, "
         f"({lo2} - {lo1}) * {rad!r} AS __big_l FROM {{df}}")
    q = (f"SELECT *, sin(__u1) AS __su1, cos(__u1) AS __cu1, sin(__u2) AS __su2, cos(__u2) AS __cu2, "
         f"__big_l AS __lam0 FROM ({q})")
    n = iterations + 1          # the last pass evaluates the series with the settled lambda
    for i in range(1, n + 1):
        lam, ss, cs = f"__lam{i - 1}", f"__ss{i}", f"__cs{i}"
        q = (f"SELECT *, sqrt(pow(__cu2 * sin({lam}), 2) + pow(__cu1 * __su2 - __su1 * __cu2 * cos({lam}), 2)) AS {ss}, "
             f"__su1 * __su2 + __cu1 * __cu2 * cos({lam}) AS {cs} FROM ({q})")
        sa = f"(CASE WHEN {ss} = 0 THEN 0.0 ELSE __cu1 * __cu2 * sin({lam}) / {ss} END)"
        q = f"SELECT *, atan2({ss}, {cs}) AS __sig{i}, {sa} AS __sa{i}, 1 - {sa} * {sa} AS __c2a{i} FROM ({q})"
        c2a = f"__c2a{i}"
        c2sm = f"(CASE WHEN {c2a} = 0 THEN 0.0 ELSE {cs} - 2 * __su1 * __su2 / {c2a} END)"
        if i < n:
            cc = f"({f!r} / 16 * {c2a} * (4 + {f!r} * (4 - 3 * {c2a})))"
            q = (f"SELECT *, __big_l + (1 - {cc}) * {f!r} * __sa{i} * (__sig{i} + {cc} * {ss} * "
                 f"({c2sm} + {cc} * {cs} * (-1 + 2 * {c2sm} * {c2sm}))) AS __lam{i} FROM ({q})")
        else:
            q = f"SELECT *, {c2sm} AS __c2sm, {c2a} * {(WGS84_A ** 2 - b * b) / (b * b)!r} AS __usq FROM ({q})"
    q = (f"SELECT *, 1 + __usq / 16384 * (4096 + __usq * (-768 + __usq * (320 - 175 * __usq))) AS __big_a, "
         f"__usq / 1024 * (256 + __usq * (-128 + __usq * (74 - 47 * __usq))) AS __big_b FROM ({q})")
    ss, cs, c2 = f"__ss{n}", f"__cs{n}", "__c2sm"
    km = (f"{b!r} * __big_a * (__sig{n} - __big_b * {ss} * ({c2} + __big_b / 4 * ({cs} * (-1 + 2 * {c2} * {c2}) "
          f"- __big_b / 6 * {c2} * (-3 + 4 * {ss} * {ss}) * (-3 + 4 * {c2} * {c2})))) / 1000.0")
    dist = (f"CASE WHEN {la1} IS NULL OR {lo1} IS NULL OR {la2} IS NULL OR {lo2} IS NULL THEN CAST(NULL AS DOUBLE) "
            f"WHEN ({la1} <=> {la2} AND {lo1} <=> {lo2}) OR {ss} = 0 THEN 0.0 "
            f"WHEN abs(__lam{iterations} - __lam{iterations - 1}) <= {TOLERANCE!r} THEN {km} "
            f"ELSE {_far_apart_km('__u1', '__u2', '__big_l')} END")
    keep = ", ".join(_q(c) for c in columns if c != out)
    return f"SELECT {keep + ', ' if keep else ''}{dist} AS {_q(out)} FROM ({q})"


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str = "distance_km", iterations: int = ITERATIONS) -> DataFrame:
    """Add column ``out``: the ellipsoidal distance in km between two points.

    Coincident points give exactly 0. Pairs for which the iteration does not
    settle within ``iterations`` steps (nearly antipodal points) are solved by
    halving instead. Null coordinates give a null distance.
    """
    text = geodesic_sql(df.columns, lat1, lon1, lat2, lon2, out, iterations)
    return df.sparkSession.sql(text, df=df)
