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
all_days AS (
    SELECT country_region, date FROM confirmed UNION SELECT country_region, date FROM recovered
    UNION SELECT country_region, date FROM deaths
),
c AS (SELECT country_region, date, sum(confirmed) AS v FROM confirmed GROUP BY ALL),
r AS (SELECT country_region, date, sum(recovered) AS v FROM recovered GROUP BY ALL),
d AS (SELECT country_region, date, sum(deaths) AS v FROM deaths GROUP BY ALL)
SELECT a.country_region, a.date, CAST(coalesce(c.v, 0) AS BIGINT) AS confirmed,
       CAST(coalesce(r.v, 0) AS BIGINT) AS recovered, CAST(coalesce(d.v, 0) AS BIGINT) AS deaths
FROM all_days a
LEFT JOIN c USING (country_region, date) LEFT JOIN r USING (country_region, date)
LEFT JOIN d USING (country_region, date)
