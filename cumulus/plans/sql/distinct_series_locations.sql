SELECT country_region,
       CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state,
       CAST(count(*) AS BIGINT) AS source_rows
FROM series_confirmed GROUP BY ALL
