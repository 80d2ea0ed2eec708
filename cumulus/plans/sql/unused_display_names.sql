SELECT n.country_region, n.country_region_map FROM display_names n
WHERE NOT EXISTS (SELECT 1 FROM location_lookup l WHERE l.Country_Region = n.country_region)
