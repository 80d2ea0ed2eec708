WITH confirmed_cells AS (
    SELECT country_region, CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_confirmed UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
confirmed AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS confirmed
    FROM confirmed_cells GROUP BY country_region, province_state, date
),
marked AS (
    SELECT *, confirmed <> lag(confirmed) OVER (PARTITION BY country_region, province_state ORDER BY date) AS changed
    FROM confirmed
),
per_loc AS (
    SELECT country_region, province_state, max(date) FILTER (WHERE changed) AS last_change,
           arg_max(confirmed, date) AS confirmed_last
    FROM marked GROUP BY country_region, province_state
),
series_end AS (SELECT max(date) AS last_day FROM confirmed)
SELECT country_region, province_state, last_change,
       CAST(date_diff('day', last_change, (SELECT last_day FROM series_end)) AS INTEGER) AS stale_days,
       CAST(confirmed_last AS BIGINT) AS confirmed_last
FROM per_loc
WHERE last_change IS NULL OR date_diff('day', last_change, (SELECT last_day FROM series_end)) >= 14
