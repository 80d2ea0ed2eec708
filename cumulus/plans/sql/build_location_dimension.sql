WITH series_keys AS (
    SELECT DISTINCT country_region,
           CASE WHEN country_region IN ('Ostrand', 'Marevia', 'Belcastro', 'Tullmark') THEN '' ELSE coalesce(province_state, '') END AS province_state
    FROM series_confirmed
),
numbered_lookup AS (
    SELECT *, row_number() OVER (ORDER BY UID) - 1 AS lu_id FROM location_lookup
),
dim AS (
    SELECT l.UID, l.iso2, l.iso3, l.code3, l.Admin2, l.Lat, l.Long_, l.Combined_Key, l.Population,
           coalesce(l.Province_State, '') AS province_state, l.Country_Region AS country_region,
           CAST(l.lu_id AS BIGINT) AS lu_id,
           coalesce(n.country_region_map, l.Country_Region) AS country_region_map,
           coalesce(g.country_group, '') AS country_group
    FROM numbered_lookup l
    JOIN series_keys k ON k.country_region = l.Country_Region
                      AND k.province_state = coalesce(l.Province_State, '')
    LEFT JOIN display_names n ON n.country_region = l.Country_Region
    LEFT JOIN country_groups g ON g.iso2 = l.iso2
)
SELECT * FROM dim
