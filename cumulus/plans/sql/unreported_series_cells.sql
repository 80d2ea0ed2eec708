SELECT 'series_confirmed' AS table_name, country_region, province_state,
       CAST(count(*) FILTER (WHERE number IS NULL) AS BIGINT) AS null_cells,
       bool_or(number IS NULL AND day = 'day_2021_06_23') AS last_day_null
FROM series_confirmed UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
GROUP BY country_region, province_state
HAVING count(*) FILTER (WHERE number IS NULL) > 0
UNION ALL
SELECT 'series_recovered' AS table_name, country_region, province_state,
       CAST(count(*) FILTER (WHERE number IS NULL) AS BIGINT) AS null_cells,
       bool_or(number IS NULL AND day = 'day_2021_06_23') AS last_day_null
FROM series_recovered UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
GROUP BY country_region, province_state
HAVING count(*) FILTER (WHERE number IS NULL) > 0
UNION ALL
SELECT 'series_deaths' AS table_name, country_region, province_state,
       CAST(count(*) FILTER (WHERE number IS NULL) AS BIGINT) AS null_cells,
       bool_or(number IS NULL AND day = 'day_2021_06_23') AS last_day_null
FROM series_deaths UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
GROUP BY country_region, province_state
HAVING count(*) FILTER (WHERE number IS NULL) > 0
