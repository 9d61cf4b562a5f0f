"""Nearest alternatives against comparing all places of a slot."""

import math
import random

from parkflow.operators.nearby import nearby_alternatives

SCHEMA = "dt string, id string, lotType string, availableLots string, lat string, lon string"


def km(a, b):
    (y, x), (v, u) = ([math.radians(float(t)) for t in p] for p in (a, b))
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def expected(rows, n, k):
    places = {}
    for dt, site, lot, count, lat, lon in rows:
        if dt.endswith("Z") and count and count.isdigit() and lat and lon:
            key = (dt, site, lot, lat, lon)
            places[key] = max(places.get(key, 0), int(count))
    out = set()
    for key, count in places.items():
        if count < n:
            near = sorted((round(km(key[3:], o[3:]), 9), o[1], o[3], o[4], c) for o, c in places.items()
                          if c >= n and o[0] == key[0] and o[2] == key[2] and o[1] != key[1])
            out |= {(*key[1:], rank, o[1], o[4], round(o[0], 6)) for rank, o in enumerate(near[:k], 1)}
    return out


def test_equals_comparing_all_places(spark):
    rng, rows = random.Random(8), []
    for slot in range(3):
        for site in range(120 if slot else 25):
            lat, lon = f"{1.3 + rng.randint(-40, 40) / 1000:.3f}", f"{103.8 + rng.randint(-40, 40) / 1000:.3f}"
            if site % 17 == 0:
                lat, lon = rng.choice([("89.9", "-170"), ("-60", "179.99"), ("-60.0", "-179.99"), ("12", "0"), ("0", "180")])
            for _ in range(rng.choice([1, 1, 1, 2])):
                rows.append((f"2024-03-10T05:0{slot}:00Z", f"S{site % 100}", rng.choice(["C", "C", "H", None]), str(rng.choice([0, 5, 19, 20, 50])), lat, lon))
    rows += [("2024-03-10T06:00:00Z", "A", "C", "1", "1.3", "103.8"), ("10/03/24 05:00:00", "B", "C", "50", "1.3", "103.8"),
             ("2024-03-10T06:00:00Z", "B", "C", "n/a", "1.3", "103.8"), ("2024-03-10T06:00:00Z", "C", "C", "50", None, "103.8")]
    found = nearby_alternatives(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(r.id, r.lotType, r.lat, r.lon, r["rank"], r.other_id, r.other_available, round(r.distance_km, 6)) for r in found}
    assert len(found) == len(expected(rows, 20, 3)) and got == expected(rows, 20, 3)
    assert nearby_alternatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cells_are_finer_where_places_lie_densely(spark):
    from parkflow.operators.nearby import KILOMETRE, first_halvings
    places = spark.range(1000).selectExpr("'s' as slot", "'=C' as lot", "0.02 + (id % 30) * 1e-6 as y", "1.8 + (id div 30) * 1e-6 as x")
    assert first_halvings(places, 3) > first_halvings(places.where("rand(1) < 0.02"), 3) >= KILOMETRE
