"""Geohash jobs against plain-Python versions over whole test tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from furrow import jobs

ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def encode(lat, lng, precision=4):
    """Textbook geohash by interval bisection (a value on a midpoint goes low)."""
    if lat is None or lng is None or math.isnan(lat) or math.isnan(lng):
        return None
    if not (-90 <= lat <= 90 and -180 <= lng <= 180):
        return None
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            bits.append(1 if lng > mid else 0)
            lng_lo, lng_hi = (mid, lng_hi) if lng > mid else (lng_lo, mid)
        else:
            mid = (lat_lo + lat_hi) / 2
            bits.append(1 if lat > mid else 0)
            lat_lo, lat_hi = (mid, lat_hi) if lat > mid else (lat_lo, mid)
        even = not even
        if len(bits) == 5:
            out.append(ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_restaurant_geohash_matches_bisection(spark, request, which):
    folder = request.getfixturevalue(which)
    rest = pd.read_parquet(f"{folder}/restaurants.parquet")
    want = {r.id: encode(none_if_nan(r.lat), none_if_nan(r.lng)) for r in rest.itertuples()}
    got = {r.id: r.geohash for r in jobs.restaurant_geohash(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_weather_cell_day_matches_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    w = pd.read_parquet(f"{folder}/weather.parquet")
    w["geohash"] = [encode(none_if_nan(a), none_if_nan(b)) for a, b in zip(w["lat"], w["lng"])]
    order = ["lat", "lng", "avg_tmpr_f", "avg_tmpr_c", "wthr_date"]
    w = w.sort_values(order, na_position="first", kind="mergesort")
    first = w.groupby(["geohash", "year", "month", "day"], dropna=False, sort=False).head(1)
    want = [
        (g if isinstance(g, str) else None, none_if_nan(r.lng), none_if_nan(r.lat),
         none_if_nan(r.avg_tmpr_f), none_if_nan(r.avg_tmpr_c), r.wthr_date, r.year, r.month, r.day)
        for g, r in zip(first["geohash"], first.itertuples())]
    got = [tuple(r) for r in jobs.weather_cell_day_dedup(spark, folder).collect()]
    key = lambda t: tuple((x is None, x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_weather_restaurant_join_matches_pandas(spark, request, which):
    folder = request.getfixturevalue(which)
    rest = pd.read_parquet(f"{folder}/restaurants.parquet")
    gaz = pd.read_parquet(f"{folder}/gazetteer.parquet")
    hits = gaz[gaz.hit_rank == 1].drop_duplicates("query").set_index("query")
    rows = []
    for r in rest.itertuples():
        lat, lng = none_if_nan(r.lat), none_if_nan(r.lng)
        if lat is None or lng is None:
            parts = [r.franchise_name, r.city, r.country]
            q = None if any(p is None for p in parts) else f"{r.franchise_name}, {r.city}, {r.country.lower()}"
            hit = hits.loc[q] if q is not None and q in hits.index else None
            lat = none_if_nan(hit.lat) if hit is not None else None
            lng = none_if_nan(hit.lng) if hit is not None else None
        rows.append((r.id, r.franchise_id, r.franchise_name, r.restaurant_franchise_id, r.country, r.city,
                     lat, lng, encode(lat, lng)))
    chosen = {}
    for row in sorted(rows, key=lambda x: x[0]):
        if row[8] is not None:
            chosen.setdefault((row[3], row[8]), row)
    by_cell = {}
    for w in jobs.weather_cell_day_dedup(spark, folder).collect():
        if w[0] is not None:
            by_cell.setdefault(w[0], []).append(w)
    want = [(w[0], w[1], w[2], w[3], w[4], w[5], w[6], w[7], w[8], p[0], p[1], p[2], p[3], p[4], p[5], p[6], p[7])
            for (rfid, gh), p in chosen.items() for w in by_cell.get(gh, [])]
    got = [tuple(r) for r in jobs.weather_restaurant_enrichment(spark, folder).collect()]
    key = lambda t: tuple((x is None, x) for x in t)
    assert len(got) == len(want)
    assert sorted(got, key=key) == sorted(want, key=key)
