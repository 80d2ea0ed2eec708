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
keys AS (
    SELECT country_region, province_state, date FROM confirmed UNION
    SELECT country_region, province_state, date FROM recovered UNION
    SELECT country_region, province_state, date FROM deaths
)
SELECT k.country_region, k.province_state, k.date,
       c.confirmed IS NOT NULL AS in_confirmed, r.recovered IS NOT NULL AS in_recovered,
       d.deaths IS NOT NULL AS in_deaths
FROM keys k
LEFT JOIN confirmed c USING (country_region, province_state, date)
LEFT JOIN recovered r USING (country_region, province_state, date)
LEFT JOIN deaths d USING (country_region, province_state, date)
WHERE c.confirmed IS NULL OR r.recovered IS NULL OR d.deaths IS NULL
