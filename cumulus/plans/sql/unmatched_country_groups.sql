SELECT g.iso2, g.country_group FROM country_groups g
WHERE NOT EXISTS (SELECT 1 FROM location_lookup l WHERE l.iso2 = g.iso2)
