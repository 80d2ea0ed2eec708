WITH series_keys AS (
    SELECT DISTINCT country_region,
           CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state
    FROM series_confirmed
),
dups AS (
    SELECT Country_Region AS country_region, coalesce(Province_State, '') AS province_state, count(*) AS rows
    FROM location_lookup GROUP BY ALL HAVING count(*) > 1
)
SELECT d.country_region, d.province_state, CAST(d.rows AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM series_keys k WHERE k.country_region = d.country_region AND k.province_state = d.province_state) AS in_series
FROM dups d
