SELECT country_region, coalesce(province_state, '') AS province_state,
       CAST(strptime(day, 'day_%Y_%m_%d') AS DATE) AS date, CAST(number AS BIGINT) AS number
FROM series_confirmed UNPIVOT INCLUDE NULLS (number FOR day IN (COLUMNS('^day_')))
