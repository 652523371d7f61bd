"""Streaming jobs: station-year, country-year, intake validation, flood counts, watermarked years."""
