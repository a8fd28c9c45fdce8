"""Nearest neighbours where the grid matters, and the price forecast."""

import datetime as dt
import math
import random
from decimal import Decimal

from snapmart.operators import nearest
from snapmart.plans.pricing import price_forecast


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * nearest.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h))))


def test_neighbours_across_cells_poles_and_date_line(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SMALL_GROUP", 0)  # use the grids for small groups too
    rng = random.Random(3)
    centres = [(41.4, 2.1), (89.9, 10.0), (-89.9, 0.0), (0.0, 179.999), (10.0, -180.0), (41.40001, 2.1)]
    places = [(round(lat + rng.gauss(0, s), 5), round(lon + rng.gauss(0, s), 5)) for lat, lon in centres for s in (1e-3, 1e-2, 1e-1) for _ in range(9)]
    places = [(lat, lon) for lat, lon in places if abs(lat) <= 90 and abs(lon) <= 180] + [(41.4, 2.1)] * 30 + [(-33.0, 151.0)]
    rows = [("a", lat, lon, i) for i, (lat, lon) in enumerate(places)]
    known = spark.createDataFrame(rows, "kind string, lat double, lon double, id int")
    found = nearest.nearest_neighbours(known.select("kind", "lat", "lon").distinct(), known, ["kind"], 5).collect()
    got: dict = {}
    for r in found:
        got.setdefault((r.lat, r.lon), []).append((r.distance_m, r.id))
    assert set(got) == set(places)
    for place, best in got.items():
        assert sorted(best) == sorted((distance(place, other), i) for i, other in enumerate(places))[:5]


FORMAT = (
    "listing_id long, snapshot_date date, price decimal(10,2), room_type string, neighbourhood string, property_type string, "
    "accommodates long, bedrooms long, beds long, minimum_nights long"
)


def snapshots(now_factor: float) -> list[tuple]:
    """Prices of 20 a guest, doubled in one neighbourhood; listings from 100 on are new."""
    rows = []
    for i in range(140):
        guests, area = 1 + i % 6, ("north", "south")[i % 2]
        price = 20.0 * guests * (1 + i % 2)
        if i < 100:
            rows.append((i, dt.date(2025, 1, 1), price, "Private room", area, "Flat", guests, 1, 1, 2))
        rows.append((i, dt.date(2025, 4, 1), price * now_factor, "Private room", area, "Flat", guests, 1, 1, 2))
    return [*rows, (900, dt.date(2025, 4, 1), None, None, "never seen", None, None, None, None, None)]


def test_forecast_learns_from_earlier_snapshots_only(spark):
    runs = [
        {r.listing_id: r for r in price_forecast(spark.createDataFrame(
            [(*r[:2], None if r[2] is None else Decimal(r[2]), *r[3:]) for r in snapshots(f)], FORMAT)).collect()}
        for f in (1.0, 3.0)
    ]
    assert len(runs[0]) == 141 and all(r.predicted_price > 0 for r in runs[0].values())
    assert runs[0].keys() == runs[1].keys()
    assert all(abs(r.predicted_price - runs[1][i].predicted_price) < 1e-6 for i, r in runs[0].items())
    for i in range(140):
        actual = float(runs[0][i].actual_price)
        assert abs(runs[0][i].predicted_price - actual) <= (0 if i < 100 else 0.25 * actual)


def test_forecast_without_earlier_prices(spark):
    latest = [r for r in snapshots(1.0) if r[1] == dt.date(2025, 4, 1)]
    rows = [(r[0], r[1], None, *r[3:]) for r in latest]
    assert price_forecast(spark.createDataFrame(rows, FORMAT)).isEmpty()
    assert price_forecast(spark.createDataFrame([], FORMAT)).isEmpty()
