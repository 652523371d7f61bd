"""Reference SQL (DuckDB dialect) for the flood jobs, over views named like the raw inputs."""

from .temperature_sql import (
    CHANGE,
    COUNTRIES,
    COUNTRY_YEARS,
    DAILY_RAIN,
    GOOD_DATE,
    MEMBERS,
    NAMES,
    STATION_YEARS,
    STATIONS,
    VALID,
)

# The class of white space stripped from causes: ASCII controls, \x1c-\x1f, NEL and Unicode separators.
WS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"

CLEAN = """aliases AS (SELECT alias, min(canonical) AS canonical FROM country_aliases GROUP BY alias),
tidy AS (SELECT * REPLACE (replace(trim(country, ' '), chr(160), '') AS country) FROM floods),
clean AS (
    SELECT t.* REPLACE (coalesce(a.canonical, t.country) AS country),
           substr(t.began, 1, 3) || '0s' AS decade
    FROM tidy t LEFT JOIN aliases a ON a.alias = t.country)"""

CAUSE_TEXT = (
    f"replace(replace(lower(regexp_replace(main_cause, '^{WS}+|{WS}+$', '', 'g')), 'rains', 'rain'), '  ', ' ')"
)

CAUSES = f"""caused AS (
    SELECT *, CASE
        WHEN main_cause IS NULL THEN NULL
        WHEN contains(txt, 'tropical storm') THEN ['tropical storms']
        WHEN contains(txt, 'tropical cyclon') THEN ['tropical cyclons']
        ELSE list_transform(string_split(txt, 'and'), lambda p: regexp_replace(p, '^{WS}+|{WS}+$', '', 'g'))
    END AS causes
    FROM (SELECT *, {CAUSE_TEXT} AS txt FROM clean))"""

BY_DECADE = f"""{CAUSES},
by_decade AS (
    SELECT decade, cause, count(*) AS n
    FROM (SELECT decade, unnest(causes) AS cause FROM caused
          WHERE decade IN ('1990s', '2000s', '2010s'))
    GROUP BY decade, cause)"""

BY_COUNTRY = "by_country AS (SELECT country, count(*) AS n FROM clean GROUP BY country)"

FLOOD_YEARS = """flood_years AS (
    SELECT TRY_CAST(substr(began, 1, 4) AS INTEGER) AS year, count(*) AS n FROM floods GROUP BY 1)"""

CELL = "CAST(round(CAST({c} AS DECIMAL(28,9)), 0) AS DOUBLE)"

POSITIVES = f"""positives AS (
    SELECT {CELL.format(c='lat')} AS cell_lat, {CELL.format(c='lon')} AS cell_lon,
           TRY_CAST(substr(began, 1, 4) AS INTEGER) AS year
    FROM clean
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND TRY_CAST(substr(began, 1, 4) AS INTEGER) IS NOT NULL)"""

TEMPS_VS_FLOODS = f"""{VALID}, {FLOOD_YEARS},
temps AS (SELECT year, CAST(round(CAST(avg(value) / 10 AS DECIMAL(28,9)), 1) AS DOUBLE) AS avg_temp
          FROM valid GROUP BY year),
tvf AS (SELECT t.year, t.avg_temp, f.n AS flood_count FROM temps t JOIN flood_years f ON f.year = t.year)"""

CLEAN_FLOODS = f"WITH {CLEAN} SELECT * FROM clean"

FLOOD_MAP = f"WITH {CLEAN} SELECT lat, lon, severity, country FROM clean"

NORMALIZE_CAUSES = f"WITH clean AS (SELECT * FROM floods), {CAUSES} SELECT flood_id, main_cause, causes FROM caused"

CAUSES_BY_DECADE = f"WITH {CLEAN}, {BY_DECADE} SELECT * FROM by_decade"

FREQUENT_CAUSES_BY_DECADE = f"WITH {CLEAN}, {BY_DECADE} SELECT * FROM by_decade WHERE n > 50"

FLOODS_BY_COUNTRY = f"WITH {CLEAN}, {BY_COUNTRY} SELECT * FROM by_country"

TOP_FLOOD_COUNTRIES = f"""WITH {CLEAN}, {BY_COUNTRY}
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY n DESC, country ASC NULLS LAST) AS INTEGER) AS rank, country, n
    FROM by_country)
WHERE rank <= 30 ORDER BY rank"""

FLOODS_PER_YEAR = f"WITH {FLOOD_YEARS} SELECT * FROM flood_years"

FLOOD_SEVERITY_DENSITY = f"""SELECT {CELL.format(c='lat')} AS cell_lat, {CELL.format(c='lon')} AS cell_lon,
       sum(severity) AS severity_total, count(*) AS n
FROM floods WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2"""

FLOODS_BY_COUNTRY_DECADE = f"WITH {CLEAN} SELECT country, decade, count(*) AS n FROM clean GROUP BY 1, 2"

CAUSE_COUNTS_BY_COUNTRY = f"""WITH {CLEAN}, {CAUSES}
SELECT country, cause, count(*) AS n
FROM (SELECT country, unnest(causes) AS cause FROM caused) GROUP BY 1, 2"""

ALIAS_USAGE_REPORT = """SELECT a.alias, a.canonical, count(f.flood_id) AS n
FROM country_aliases a
LEFT JOIN floods f ON replace(trim(f.country, ' '), chr(160), '') = a.alias
GROUP BY a.alias, a.canonical"""

FLOOD_RECORD_VALIDATION = """WITH r AS (
    SELECT flood_id, list_filter([
        CASE WHEN country IS NULL OR regexp_replace(country, '[ ' || chr(160) || ']', '', 'g') = ''
             THEN 'null_country' END,
        CASE WHEN began IS NULL OR NOT regexp_full_match(substr(began, 1, 4), '[0-9]{4}')
             THEN 'bad_began' END,
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates' END,
        CASE WHEN lat < -90 OR lat > 90 OR lon < -180 OR lon > 180 THEN 'bad_coordinates' END,
        CASE WHEN severity IS NULL THEN 'null_severity' END], lambda x: x IS NOT NULL) AS found
    FROM floods)
SELECT * FROM (
    SELECT flood_id,
           list_sort(list_distinct(flatten(list(found))
               || CASE WHEN count(*) > 1 THEN ['repeated'] ELSE [] END)) AS issues,
           count(*) AS n_rows
    FROM r GROUP BY flood_id)
WHERE len(issues) > 0"""

FLOOD_ARCHIVE_UPSERT = f"WITH {CLEAN} SELECT DISTINCT * FROM clean"

TEMPERATURE_VS_FLOODS = f"WITH {TEMPS_VS_FLOODS} SELECT * FROM tvf"

TEMPERATURE_FLOOD_CORRELATION = f"""WITH {TEMPS_VS_FLOODS}
SELECT count(*) AS n_years,
       CASE WHEN count(*) < 2 OR stddev_samp(avg_temp) = 0 OR stddev_samp(flood_count) = 0 THEN NULL
            ELSE covar_samp(avg_temp, flood_count) / (stddev_samp(avg_temp) * stddev_samp(flood_count))
       END AS r
FROM tvf"""

FLOOD_TREND_LINE = f"""WITH {TEMPS_VS_FLOODS},
fit AS (
    SELECT var_samp(avg_temp) AS vx, var_samp(flood_count) AS vy,
           covar_samp(avg_temp, flood_count) AS cxy, avg(avg_temp) AS mx, avg(flood_count) AS my
    FROM tvf),
line AS (
    SELECT CASE WHEN vx > 0 THEN cxy / vx END AS slope,
           my - (CASE WHEN vx > 0 THEN cxy / vx END) * mx AS intercept,
           CASE WHEN vx > 0 THEN CASE WHEN vy = 0 THEN 1.0 ELSE cxy * cxy / (vx * vy) END END AS r2
    FROM fit)
SELECT t.year, t.avg_temp, t.flood_count, l.slope, l.intercept, l.r2,
       l.intercept + l.slope * t.avg_temp AS fitted
FROM tvf t, line l"""

WARMING_VS_FLOODS_BY_COUNTRY = f"""WITH {VALID}, {STATION_YEARS}, {COUNTRIES}, {COUNTRY_YEARS}, {NAMES},
{MEMBERS}, {CHANGE}, {CLEAN}
SELECT c.country, c.diff, c.iso3, (SELECT count(*) FROM clean f WHERE f.country = c.country) AS n_floods
FROM change c"""

UNRESOLVED_COUNTRY_NAMES = f"""WITH {VALID}, {STATION_YEARS}, {COUNTRIES}, {COUNTRY_YEARS}, {CLEAN},
dim AS (
    SELECT lower(trim(country, ' ')) AS name_key, arg_min(un_member, country) AS un_member
    FROM country_dim GROUP BY 1),
names AS (
    SELECT 'temperature' AS source, country FROM country_years
    UNION ALL
    SELECT 'floods' AS source, country FROM clean WHERE country IS NOT NULL)
SELECT n.source, n.country,
       CASE WHEN d.un_member IS NULL THEN 'unknown' ELSE 'not_un_member' END AS reason,
       count(*) AS n
FROM names n LEFT JOIN dim d ON d.name_key = lower(trim(n.country, ' '))
WHERE d.un_member IS NULL OR NOT d.un_member
GROUP BY 1, 2, 3"""

CELL_YEAR_FLOOD_COUNTS = f"WITH {CLEAN}, {POSITIVES} SELECT cell_lat, cell_lon, year, count(*) AS n FROM positives GROUP BY 1, 2, 3"

WHOLE_DATE = """CASE WHEN regexp_full_match({c}, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}')
         THEN CAST(try_strptime(replace({c}, '/', '-'), '%Y-%m-%d') AS DATE) END"""

FLOOD_BURDEN_BY_COUNTRY_YEAR = f"""WITH {CLEAN},
dated AS (
    SELECT country, {WHOLE_DATE.format(c='began')} AS first, {WHOLE_DATE.format(c='ended')} AS ended, dead, displaced
    FROM (SELECT DISTINCT * FROM clean)),
lasting AS (
    SELECT *, CASE WHEN ended >= first THEN ended ELSE first END AS last FROM dated WHERE first IS NOT NULL),
flooded AS (
    SELECT country, year(day) AS year, count(*) AS flood_days
    FROM (SELECT DISTINCT country, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM lasting)
    GROUP BY 1, 2),
begun AS (
    SELECT country, year(first) AS year, count(*) AS n_floods, sum(dead) AS dead, sum(displaced) AS displaced
    FROM lasting GROUP BY 1, 2)
SELECT f.country, f.year, coalesce(b.n_floods, 0) AS n_floods, f.flood_days,
       coalesce(b.dead, 0) AS dead, coalesce(b.displaced, 0) AS displaced
FROM flooded f LEFT JOIN begun b ON b.country IS NOT DISTINCT FROM f.country AND b.year = f.year"""

FLOOD_ANTECEDENT_RAINFALL = f"""WITH {DAILY_RAIN}, {STATIONS},
cell_days AS (
    SELECT {CELL.format(c='s.lat')} AS cell_lat, {CELL.format(c='s.lon')} AS cell_lon,
           CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) AS day, avg(value) AS rain
    FROM daily_rain r JOIN stations s ON s.station = r.station WHERE {GOOD_DATE} GROUP BY 1, 2, 3),
placed AS (
    SELECT DISTINCT flood_id, {CELL.format(c='lat')} AS cell_lat, {CELL.format(c='lon')} AS cell_lon,
           {WHOLE_DATE.format(c='began')} AS began_date
    FROM floods WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT flood_id, began_date, count(rain) AS days_reported, sum(rain) AS rain_tenths, max(rain) AS max_day_tenths
FROM placed p LEFT JOIN cell_days c
  ON c.cell_lat = p.cell_lat AND c.cell_lon = p.cell_lon AND c.day BETWEEN p.began_date - 7 AND p.began_date
WHERE began_date IS NOT NULL GROUP BY 1, 2"""

NEAREST_STATION_FOR_FLOODS = f"""WITH {VALID}, {STATION_YEARS}, {STATIONS},
reporting AS (
    SELECT y.*, radians(s.lat) AS b, radians(s.lon) AS m FROM station_years y JOIN stations s ON s.station = y.station
    WHERE avg_tenths IS NOT NULL AND s.lat BETWEEN -90 AND 90 AND s.lon BETWEEN -180 AND 180),
placed AS (
    SELECT DISTINCT flood_id, TRY_CAST(substr(began, 1, 4) AS INTEGER) AS year, radians(lat) AS a, radians(lon) AS l
    FROM floods WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (
    SELECT flood_id, p.year, station, avg_tenths,
           CASE WHEN station IS NOT NULL THEN CAST(round(CAST(2 * 6371 * asin(least(1, sqrt(pow(sin((b - a) / 2), 2)
               + cos(a) * cos(b) * pow(sin((m - l) / 2), 2)))) AS DECIMAL(28,9)), 3) AS DOUBLE) END AS distance_km
    FROM placed p LEFT JOIN reporting r ON r.year = p.year WHERE p.year IS NOT NULL)
SELECT flood_id, year, station, distance_km, avg_tenths FROM pairs
QUALIFY row_number() OVER (PARTITION BY flood_id ORDER BY distance_km, station) = 1"""
