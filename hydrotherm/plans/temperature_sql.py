"""Reference SQL (DuckDB dialect) for the temperature jobs, over views named like the raw inputs.

Tests run these next to the Spark jobs and compare the rows. They restate
each result plainly (self-joins, window functions) rather than mirroring the
Spark plans. Rounding goes through DECIMAL(28,9) in both engines.
"""

YEAR = "TRY_CAST(substr(obs_date, 1, 4) AS INTEGER)"

GOOD_DATE = "(regexp_full_match(obs_date, '[0-9]{8}') AND try_strptime(obs_date, '%Y%m%d') IS NOT NULL)"

VALID = f"""valid AS (
    SELECT *, {YEAR} AS year FROM observations
    WHERE element = 'TAVG' AND qflag IS NULL AND {YEAR} >= 1985)"""

STATION_YEARS = """station_years AS (
    SELECT station, year, avg(value) AS avg_tenths FROM valid GROUP BY station, year)"""

COUNTRIES = """countries AS (
    SELECT substr(line, 1, 2) AS country_code, trim(substr(line, 4), ' ') AS country
    FROM country_lines)"""

COUNTRY_YEARS = """country_years AS (
    SELECT c.country_code, p.year,
           CAST(round(CAST(p.avg_tenths / 10 AS DECIMAL(28,9)), 4) AS DOUBLE) AS avg_temp,
           c.country
    FROM (SELECT substr(station, 1, 2) AS country_code, year, avg(avg_tenths) AS avg_tenths
          FROM station_years GROUP BY 1, 2) p
    JOIN countries c ON c.country_code = p.country_code)"""

MEMBERS = """dim AS (
    SELECT lower(trim(country, ' ')) AS name_key,
           arg_min(iso3, country) AS iso3, arg_min(iso2, country) AS iso2,
           arg_min(continent, country) AS continent, arg_min(un_member, country) AS un_member
    FROM country_dim GROUP BY 1),
members AS (SELECT * FROM dim WHERE un_member)"""

STATIONS = """stations AS (
    SELECT substr(line, 1, 11) AS station,
           TRY_CAST(trim(substr(line, 13, 8)) AS DOUBLE) AS lat,
           TRY_CAST(trim(substr(line, 22, 9)) AS DOUBLE) AS lon
    FROM (SELECT DISTINCT line FROM station_lines))"""

CELL_YEARS = """cell_years AS (
    SELECT CAST(round(CAST(s.lat AS DECIMAL(28,9)), 0) AS DOUBLE) AS cell_lat,
           CAST(round(CAST(s.lon AS DECIMAL(28,9)), 0) AS DOUBLE) AS cell_lon,
           y.year, avg(y.avg_tenths) AS avg_tenths
    FROM station_years y JOIN stations s ON s.station = y.station
    GROUP BY 1, 2, 3)"""

LAGS = """features AS (
    SELECT * FROM (
        SELECT cell_lat, cell_lon, year, avg_tenths,
               lag(avg_tenths, 1) OVER w AS lag1, lag(avg_tenths, 2) OVER w AS lag2,
               lag(avg_tenths, 3) OVER w AS lag3, lag(avg_tenths, 4) OVER w AS lag4,
               lag(avg_tenths, 5) OVER w AS lag5, lag(avg_tenths, 6) OVER w AS lag6,
               lag(avg_tenths, 7) OVER w AS lag7, lag(avg_tenths, 8) OVER w AS lag8,
               lag(avg_tenths, 9) OVER w AS lag9, lag(avg_tenths, 10) OVER w AS lag10
        FROM cell_years
        WINDOW w AS (PARTITION BY cell_lat, cell_lon ORDER BY year))
    WHERE lag10 IS NOT NULL)"""

CHANGE = """change AS (
    SELECT b.country, 1985 AS base_year, 2019 AS target_year,
           CAST(round(CAST(b.avg_temp AS DECIMAL(28,9)), 2) AS DOUBLE) AS base_temp,
           CAST(round(CAST(t.avg_temp AS DECIMAL(28,9)), 2) AS DOUBLE) AS target_temp,
           CAST(round(CAST(t.avg_temp - b.avg_temp AS DECIMAL(28,9)), 2) AS DOUBLE) AS diff,
           m.iso3, m.iso2, m.continent
    FROM names b JOIN names t ON t.country = b.country
    JOIN members m ON m.name_key = lower(trim(b.country, ' '))
    WHERE b.year = 1985 AND t.year = 2019)"""

NAMES = """names AS (
    SELECT country, year, avg(avg_temp) AS avg_temp FROM country_years GROUP BY country, year)"""

RANKING = """ranking AS (
    SELECT CAST(row_number() OVER (ORDER BY diff DESC NULLS LAST, country) AS INTEGER) AS rank, *
    FROM change)"""

TAGGED = """tagged AS (
    SELECT y.country_code, y.year, y.avg_temp, y.country, m.iso2, m.continent
    FROM country_years y JOIN members m ON m.name_key = lower(trim(y.country, ' ')))"""

CONTINENT_NAME = """CASE continent WHEN 'SA' THEN 'South America' WHEN 'EU' THEN 'Europe'
         WHEN 'NA' THEN 'North America' WHEN 'AS' THEN 'Asia' WHEN 'OC' THEN 'Oceania'
         WHEN 'AF' THEN 'Africa' ELSE continent END"""

_CY = f"WITH {VALID}, {STATION_YEARS}, {COUNTRIES}, {COUNTRY_YEARS}"

READ_OBSERVATIONS = f"SELECT *, {YEAR} AS year FROM observations WHERE {YEAR} >= 1985"

READ_COUNTRIES = f"WITH {COUNTRIES} SELECT * FROM countries"

READ_STATIONS = f"WITH {STATIONS} SELECT * FROM stations"

STAGED_OBSERVATIONS = f"WITH {VALID} SELECT * FROM valid"

STATION_YEAR_TEMPERATURE = f"WITH {VALID}, {STATION_YEARS} SELECT * FROM station_years"

COUNTRY_YEAR_TEMPERATURE = f"{_CY} SELECT * FROM country_years"

WORLD_TEMPERATURE_TREND = f"""{_CY}
SELECT year, CAST(round(CAST(avg(avg_temp) AS DECIMAL(28,9)), 2) AS DOUBLE) AS avg_temp
FROM country_years GROUP BY year ORDER BY year"""

COUNTRY_NAME_YEAR_TEMPERATURE = f"{_CY}, {NAMES} SELECT * FROM names"

OBSERVATION_YEAR_TEMPERATURE = f"""WITH {VALID}
SELECT year, CAST(round(CAST(avg(value) / 10 AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_temp
FROM valid GROUP BY year"""

TEMPERATURE_CHANGE = f"{_CY}, {NAMES}, {MEMBERS}, {CHANGE} SELECT * FROM change"

WARMING_RANKING = f"{_CY}, {NAMES}, {MEMBERS}, {CHANGE}, {RANKING} SELECT * FROM ranking ORDER BY rank"

TOP_WARMING_COUNTRIES = (
    f"{_CY}, {NAMES}, {MEMBERS}, {CHANGE}, {RANKING} SELECT * FROM ranking WHERE rank <= 32 ORDER BY rank"
)

TEMPERATURE_WITH_CONTINENT = f"{_CY}, {MEMBERS}, {TAGGED} SELECT * FROM tagged"

CONTINENT_LIST = f"""{_CY}, {MEMBERS}, {TAGGED}
SELECT continent, {CONTINENT_NAME} AS continent_name FROM (SELECT DISTINCT continent FROM tagged)"""

TEMPERATURE_FOR_CONTINENTS = f"""{_CY}, {MEMBERS}, {TAGGED}
SELECT *, {CONTINENT_NAME} AS continent_name FROM tagged"""

RESOLVE_COUNTRY_CODES = f"""WITH {COUNTRIES}, {MEMBERS}
SELECT c.country, m.iso3, m.iso2, m.continent
FROM (SELECT DISTINCT country FROM countries) c
LEFT JOIN members m ON m.name_key = lower(trim(c.country, ' '))"""

DISTINCT_COUNTRY_COUNT = f"{_CY} SELECT count(DISTINCT country) AS n FROM country_years"

CELL_YEAR_TEMPERATURE = f"WITH {VALID}, {STATION_YEARS}, {STATIONS}, {CELL_YEARS} SELECT * FROM cell_years"

CELL_LAG_FEATURES = (
    f"WITH {VALID}, {STATION_YEARS}, {STATIONS}, {CELL_YEARS}, {LAGS} SELECT * FROM features"
)

COUNTRY_YEAR_STATION_COUNTS = f"""WITH {VALID}
SELECT substr(station, 1, 2) AS country_code, year,
       count(DISTINCT station) AS n_stations, count(*) AS n_readings
FROM valid GROUP BY 1, 2"""

DAILY_RAIN = """daily_rain AS (
    SELECT station, obs_date, value FROM observations
    WHERE element = 'PRCP' AND qflag IS NULL AND value >= 0
    QUALIFY row_number() OVER (PARTITION BY station, obs_date ORDER BY loaded_at DESC, value DESC) = 1)"""

CELL_YEAR_PRECIPITATION = f"""WITH {DAILY_RAIN}, {STATIONS},
station_rain AS (
    SELECT station, {YEAR} AS year, sum(value) AS total, avg(value) AS daily
    FROM daily_rain WHERE {YEAR} >= 1985 GROUP BY 1, 2)
SELECT CAST(round(CAST(s.lat AS DECIMAL(28,9)), 0) AS DOUBLE) AS cell_lat,
       CAST(round(CAST(s.lon AS DECIMAL(28,9)), 0) AS DOUBLE) AS cell_lon,
       r.year, avg(r.total) AS total_tenths, avg(r.daily) AS daily_tenths, count(*) AS n_stations
FROM station_rain r JOIN stations s ON s.station = r.station GROUP BY 1, 2, 3"""

COUNTRY_TEMPERATURE_ANOMALIES = f"""WITH {VALID}, {COUNTRIES},
dated AS (
    SELECT station, year, substr(obs_date, 5, 2) AS month, value FROM valid
    WHERE {GOOD_DATE} AND value >= -2731),
normals AS (
    SELECT station, month, avg(value) AS normal FROM dated WHERE year BETWEEN 1991 AND 2020 GROUP BY 1, 2),
station_departures AS (
    SELECT d.station, d.year, avg(d.value - n.normal) AS departure
    FROM dated d JOIN normals n ON n.station = d.station AND n.month = d.month GROUP BY 1, 2)
SELECT c.country_code, c.country, p.year,
       CAST(round(CAST(p.departure / 10 AS DECIMAL(28,9)), 6) AS DOUBLE) AS anomaly, p.n_stations
FROM (SELECT substr(station, 1, 2) AS country_code, year, avg(departure) AS departure, count(*) AS n_stations
      FROM station_departures GROUP BY 1, 2) p
JOIN countries c ON c.country_code = p.country_code"""
