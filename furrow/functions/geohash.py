"""Geohash cells as native expressions (no Python per row).

A geohash of precision p interleaves 5p bits, longitude first: the longitude
range [-180, 180] is halved ceil(5p/2) times and the latitude range [-90, 90]
floor(5p/2) times, and each group of five bits indexes the base-32 alphabet.
A value exactly on an inner cell edge falls in the lower cell; the range ends
belong to the outer cells, so (90, 180) is all ``z`` and (-90, -180) all ``0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-32 alphabet of geohash cells.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _interleaved(first: int, second: int) -> int:
    """Five bits taken in turn from ``first`` (three bits) and ``second`` (two bits)."""
    bits = [first >> 2, second >> 1, first >> 1, second, first]
    return sum((b & 1) << (4 - i) for i, b in enumerate(bits))


# The alphabet ordered by (three bits of one index, two bits of the other), read as one number.
_BY_INDEX_BITS = "".join(ALPHABET[_interleaved(i >> 2, i & 3)] for i in range(32))


def _cell_index(value: Column, low: float, high: float, bits: int) -> Column:
    """Index of the cell holding ``value`` among 2**bits equal cells of [low, high]."""
    scaled = (value - F.lit(low)) / F.lit(high - low) * F.lit(float(1 << bits))
    index = F.ceil(scaled).cast("long") - F.lit(1)
    return F.greatest(index, F.lit(0)).cast("long")


def geohash(lat: Column | str, lng: Column | str, precision: int = 4) -> Column:
    """Base-32 geohash of (lat, lng); NULL for NULL, NaN or out-of-range input.

    A character stands for three bits of one cell index and two of the other, by
    turns longitude and latitude first, and is looked up by these bits.
    """
    lat = F.col(lat) if isinstance(lat, str) else lat
    lng = F.col(lng) if isinstance(lng, str) else lng
    total = 5 * precision
    lng_left, lat_left = (total + 1) // 2, total // 2
    x = _cell_index(lng, -180.0, 180.0, lng_left)
    y = _cell_index(lat, -90.0, 90.0, lat_left)
    characters = []
    for i in range(precision):
        lng_left -= 3 - i % 2
        lat_left -= 2 + i % 2
        x_bits, y_bits = F.shiftright(x, lng_left), F.shiftright(y, lat_left)
        three, two = (x_bits, y_bits) if i % 2 == 0 else (y_bits, x_bits)
        index = three.bitwiseAND(F.lit(7)) * F.lit(4) + two.bitwiseAND(F.lit(3))
        characters.append(F.substring(F.lit(_BY_INDEX_BITS), index.cast("int") + F.lit(1), F.lit(1)))
    valid = (lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
             & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0))
    return F.when(valid, F.concat(*characters))
