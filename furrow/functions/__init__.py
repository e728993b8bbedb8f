"""Column expressions: text cleaning, address patterns, street names, dates and geohash cells."""
