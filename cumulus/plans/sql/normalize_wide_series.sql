WITH confirmed_cells AS (
    SELECT country_region, CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state,
           CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, number
    FROM series_confirmed UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
),
confirmed AS (
    SELECT country_region, province_state, date, CAST(coalesce(sum(number), 0) AS BIGINT) AS confirmed
    FROM confirmed_cells GROUP BY country_region, province_state, date
)
SELECT * FROM confirmed
