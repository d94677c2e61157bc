"""Property checks with generated inputs."""

import json
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridgeline.functions.geodesic import with_geodesic_km
from ridgeline.sources.dumps import literal_record

scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**12, 10**12),
                    st.floats(allow_nan=False, allow_infinity=False, width=64), st.text(max_size=20))
values = st.recursive(scalars, lambda inner: st.one_of(st.lists(inner, max_size=4),
                                                       st.dictionaries(st.text(max_size=8), inner, max_size=4)),
                      max_leaves=12)
records = st.dictionaries(st.text(max_size=10), values, max_size=6)


@settings(max_examples=200, deadline=None)
@given(records)
def test_python_and_json_spellings_parse_alike(rec):
    as_json = literal_record(json.dumps(rec))
    as_python = literal_record(repr(rec))
    assert as_json is not None and as_python is not None
    assert json.loads(as_json) == json.loads(as_python) == json.loads(json.dumps(rec))


def vincenty_km(lat1, lon1, lat2, lon2):
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(200):
        ss = math.hypot(math.cos(u2) * math.sin(lam),
                        math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        sig = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * math.sin(lam) / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, big_l + (1 - c) * f * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-13:
            break
    usq = c2a * (a * a - b * b) / (b * b)
    big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = big_b * ss * (c2sm + big_b / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                           - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * big_a * (sig - ds) / 1000.0


def test_geodesic_matches_plain_python_on_random_pairs(spark):
    rnd = random.Random(17)
    rows = [(rnd.uniform(-70, 70), rnd.uniform(-180, 180), rnd.uniform(-70, 70), rnd.uniform(-180, 180))
            for _ in range(300)]
    rows = [r for r in rows if abs(abs(r[1] - r[3]) - 180) > 20]   # keep clear of antipodal pairs
    rows += [(51.5 + rnd.uniform(-0.1, 0.1), -0.1 + rnd.uniform(-0.2, 0.2),
              51.5 + rnd.uniform(-0.1, 0.1), -0.1 + rnd.uniform(-0.2, 0.2)) for _ in range(200)]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = with_geodesic_km(df, "lat1", "lon1", "lat2", "lon2").collect()
    for r in got:
        assert r["distance_km"] == pytest.approx(vincenty_km(r[0], r[1], r[2], r[3]), rel=1e-9, abs=1e-9)
