"""Reference SQL (DuckDB dialect) for the data-quality jobs over the readings."""

from .temperature_sql import COUNTRIES, GOOD_DATE, STATIONS, VALID

OBSERVATION_QUALITY_REPORT = f"""SELECT
    CASE WHEN regexp_full_match(substr(obs_date, 1, 4), '[0-9]{{4}}')
         THEN CAST(substr(obs_date, 1, 4) AS INTEGER) END AS year,
    element,
    count(*) AS n_rows,
    count(*) FILTER (WHERE qflag IS NOT NULL) AS flagged,
    count(*) FILTER (WHERE value IS NULL) AS null_value,
    count(*) FILTER (WHERE value = -9999) AS missing_marker,
    count(*) FILTER (WHERE NOT coalesce({GOOD_DATE}, false)) AS bad_date
FROM observations GROUP BY 1, 2"""

QUARANTINE_INVALID_OBSERVATIONS = f"""SELECT * FROM (
    SELECT *, CASE WHEN NOT coalesce({GOOD_DATE}, false) THEN 'bad_date'
                   WHEN value IS NULL THEN 'null_value'
                   WHEN value = -9999 THEN 'missing_marker' END AS reason
    FROM observations)
WHERE reason IS NOT NULL"""

DUPLICATE_OBSERVATION_REPORT = """WITH d AS (
    SELECT station, obs_date, element, value, mflag, qflag, sflag, obs_time, loaded_at, count(*) AS c
    FROM observations GROUP BY ALL)
SELECT station, obs_date, element, CAST(sum(c) AS BIGINT) AS n_rows,
       count(DISTINCT value) AS n_values, CAST(sum(c) - count(*) AS BIGINT) AS exact_repeats
FROM d GROUP BY station, obs_date, element HAVING sum(c) >= 2"""

LATE_OBSERVATIONS_REPORT = f"""WITH d AS (
    SELECT CAST(substr(obs_date, 1, 4) AS INTEGER) AS year,
           epoch_us(loaded_at) - epoch_us(CAST(strptime(obs_date, '%Y%m%d') AS TIMESTAMP)) AS delay
    FROM observations WHERE coalesce({GOOD_DATE}, false))
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE delay > 30 * 86400000000) AS n_late,
       CAST(floor(max(delay) / 86400000000) AS BIGINT) AS max_delay_days
FROM d GROUP BY year"""

LATEST_OBSERVATIONS = """SELECT station, obs_date, element, value, mflag, qflag, sflag, obs_time, loaded_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY station, obs_date, element
        ORDER BY loaded_at DESC, value DESC NULLS LAST, qflag ASC NULLS FIRST,
                 mflag ASC NULLS FIRST, sflag ASC NULLS FIRST, obs_time ASC NULLS FIRST) AS rn
    FROM observations)
WHERE rn = 1"""

UNKNOWN_STATION_PREFIXES = f"""WITH {VALID}, {COUNTRIES}
SELECT substr(station, 1, 2) AS country_code, count(DISTINCT station) AS n_stations, count(*) AS n_readings
FROM valid
WHERE substr(station, 1, 2) NOT IN (SELECT country_code FROM countries)
GROUP BY 1"""

STATIONS_WITHOUT_LOCATION = f"""WITH {VALID}, {STATIONS},
located AS (SELECT station, bool_or(lat IS NOT NULL AND lon IS NOT NULL) AS ok FROM stations GROUP BY 1)
SELECT v.station, CASE WHEN l.ok IS NULL THEN 'unlisted' ELSE 'no_coordinates' END AS reason,
       count(*) AS n_readings
FROM valid v LEFT JOIN located l ON l.station = v.station
WHERE l.ok IS NULL OR NOT l.ok
GROUP BY 1, 2"""
