WITH series_keys AS (
    SELECT DISTINCT country_region,
           CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state
    FROM series_confirmed
)
SELECT k.country_region, k.province_state, CAST(count(l.UID) AS BIGINT) AS lookup_rows
FROM series_keys k
LEFT JOIN location_lookup l ON l.Country_Region = k.country_region AND coalesce(l.Province_State, '') = k.province_state
GROUP BY k.country_region, k.province_state
HAVING count(l.UID) <> 1
