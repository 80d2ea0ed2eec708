WITH confirmed_cells AS (
    SELECT country_region, CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_confirmed UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
confirmed AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS confirmed
    FROM confirmed_cells GROUP BY country_region, province_state, date
),
recovered_cells AS (
    SELECT country_region, CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_recovered UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
recovered AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS recovered
    FROM recovered_cells GROUP BY country_region, province_state, date
),
deaths_cells AS (
    SELECT country_region, CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_deaths UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
deaths AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS deaths
    FROM deaths_cells GROUP BY country_region, province_state, date
),
long AS (
    SELECT 'confirmed' AS series, country_region, province_state, date, confirmed AS v FROM confirmed
    UNION ALL SELECT 'recovered', country_region, province_state, date, recovered FROM recovered
    UNION ALL SELECT 'deaths', country_region, province_state, date, deaths FROM deaths
),
lagged AS (
    SELECT *, lag(v) OVER (PARTITION BY series, country_region, province_state ORDER BY date) AS previous FROM long
)
SELECT series, country_region, province_state, date, CAST(previous AS BIGINT) AS previous,
       CAST(v AS BIGINT) AS current, CAST(previous - v AS BIGINT) AS drop
FROM lagged WHERE v < previous
