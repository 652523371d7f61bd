"""Reference SQL (DuckDB dialect) for the deterministic parts of the flood-model jobs."""

from .flood_sql import CLEAN, POSITIVES
from .temperature_sql import CELL_YEARS, LAGS, STATION_YEARS, STATIONS, VALID

_FEATURES = f"{VALID}, {STATION_YEARS}, {STATIONS}, {CELL_YEARS}, {LAGS}, {CLEAN}, {POSITIVES}"

FLOOD_TRAINING_SET = f"""WITH {_FEATURES}
SELECT f.*, CASE WHEN p.year IS NULL THEN 0 ELSE 1 END AS label
FROM features f
LEFT JOIN positives p ON p.cell_lat = f.cell_lat AND p.cell_lon = f.cell_lon AND p.year = f.year"""

FLOOD_TRAINING_SET_DISTINCT = f"""WITH {_FEATURES}
SELECT f.*, CASE WHEN EXISTS (
    SELECT 1 FROM positives p
    WHERE p.cell_lat = f.cell_lat AND p.cell_lon = f.cell_lon AND p.year = f.year) THEN 1 ELSE 0 END AS label
FROM features f"""

UNMATCHED_FLOOD_POSITIVES = f"""WITH {_FEATURES}
SELECT cell_lat, cell_lon, year, count(*) AS n FROM positives p
WHERE NOT EXISTS (
    SELECT 1 FROM features f
    WHERE f.cell_lat = p.cell_lat AND f.cell_lon = p.cell_lon AND f.year = p.year)
GROUP BY 1, 2, 3"""

FLOOD_CLASS_RATIO = f"""WITH t AS ({FLOOD_TRAINING_SET})
SELECT count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
       least(CAST(round(CAST(count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label = 0)
                             AS DECIMAL(28,9)), 4) AS DOUBLE), 1.0) AS ratio
FROM t"""
