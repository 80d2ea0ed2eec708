WITH series_keys AS (
    SELECT DISTINCT country_region,
           CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state
    FROM series_confirmed
),
numbered_lookup AS (
    SELECT *, row_number() OVER (ORDER BY UID) - 1 AS lu_id FROM location_lookup
),
dim AS (
    SELECT l.UID, l.iso2, l.iso3, l.code3, l.Admin2, l.Lat, l.Long_, l.Combined_Key, l.Population,
           coalesce(l.Province_State, '') AS province_state, l.Country_Region AS country_region,
           CAST(l.lu_id AS BIGINT) AS lu_id,
           coalesce(n.country_region_map, l.Country_Region) AS country_region_map,
           coalesce(g.country_group, '') AS country_group
    FROM numbered_lookup l
    JOIN series_keys k ON k.country_region = l.Country_Region
                      AND k.province_state = coalesce(l.Province_State, '')
    LEFT JOIN display_names n ON n.country_region = l.Country_Region
    LEFT JOIN country_groups g ON g.iso2 = l.iso2
),
confirmed_cells AS (
    SELECT country_region, coalesce(province_state, '') AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_confirmed UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
confirmed AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS confirmed
    FROM confirmed_cells GROUP BY country_region, province_state, date
),
recovered_cells AS (
    SELECT country_region, coalesce(province_state, '') AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_recovered UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
recovered AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS recovered
    FROM recovered_cells GROUP BY country_region, province_state, date
),
deaths_cells AS (
    SELECT country_region, coalesce(province_state, '') AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_deaths UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
deaths AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS deaths
    FROM deaths_cells GROUP BY country_region, province_state, date
),
j1 AS (
    SELECT coalesce(dim.country_region, c.country_region) AS country_region,
           coalesce(dim.province_state, c.province_state) AS province_state,
           dim.lu_id, c.date, c.confirmed
    FROM (SELECT country_region, province_state, lu_id FROM dim) dim
    FULL OUTER JOIN confirmed c ON c.country_region = dim.country_region AND c.province_state = dim.province_state
),
j2 AS (
    SELECT coalesce(j1.country_region, r.country_region) AS country_region,
           coalesce(j1.province_state, r.province_state) AS province_state,
           j1.lu_id, coalesce(j1.date, r.date) AS date, j1.confirmed, r.recovered
    FROM j1 FULL OUTER JOIN recovered r
      ON r.country_region = j1.country_region AND r.province_state = j1.province_state AND r.date = j1.date
),
j3 AS (
    SELECT coalesce(j2.country_region, d.country_region) AS country_region,
           coalesce(j2.province_state, d.province_state) AS province_state,
           j2.lu_id, coalesce(j2.date, d.date) AS date, j2.confirmed, j2.recovered, d.deaths
    FROM j2 FULL OUTER JOIN deaths d
      ON d.country_region = j2.country_region AND d.province_state = j2.province_state AND d.date = j2.date
),
rows AS (
    SELECT CAST(coalesce(lu_id, -1) AS BIGINT) AS lu_id, country_region, province_state, date,
           CAST(coalesce(confirmed, 0) AS BIGINT) AS confirmed, CAST(coalesce(recovered, 0) AS BIGINT) AS recovered,
           CAST(coalesce(deaths, 0) AS BIGINT) AS deaths
    FROM j3 WHERE date IS NOT NULL
),
lagged AS (
    SELECT lu_id, country_region, province_state, date, confirmed,
           confirmed - deaths - recovered AS active, deaths, recovered
    FROM rows
)
SELECT *,
       coalesce(lag(confirmed, 1) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_1_confirmed,
       coalesce(lag(recovered, 1) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_1_recovered,
       coalesce(lag(deaths, 1) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_1_deaths,
       coalesce(lag(active, 1) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_1_active,
       coalesce(lag(confirmed, 7) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_7_confirmed,
       coalesce(lag(recovered, 7) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_7_recovered,
       coalesce(lag(deaths, 7) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_7_deaths,
       coalesce(lag(active, 7) OVER (PARTITION BY country_region, province_state ORDER BY date), 0) AS lag_7_active
FROM lagged
QUALIFY confirmed > 0 OR recovered > 0 OR deaths > 0 OR active > 0
