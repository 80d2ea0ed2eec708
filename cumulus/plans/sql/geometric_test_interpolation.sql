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
),
reports AS (
    SELECT d.lu_id, CAST(strptime(f.date, '%Y-%m-%d') AS DATE) AS date,
           sum(coalesce(f.total_tests, 0)) AS reported
    FROM test_reports f JOIN dim d ON f.iso_code = d.iso3
    GROUP BY d.lu_id, f.date
),
positioned AS (
    SELECT lu_id, date, reported,
           row_number() OVER (PARTITION BY lu_id ORDER BY date) - 1 AS x,
           CASE WHEN reported <> 0 THEN reported END AS y
    FROM reports
),
counted AS (
    SELECT *,
           count(y) OVER (PARTITION BY lu_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k,
           count(y) OVER (PARTITION BY lu_id) AS n_obs,
           last_value(y IGNORE NULLS) OVER (PARTITION BY lu_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried
    FROM positioned
),
observations AS (
    SELECT lu_id, k, x AS ox, y AS oy FROM counted WHERE y IS NOT NULL
),
anchored AS (
    SELECT c.*,
           CASE WHEN c.k = 0 THEN 1 WHEN c.k = c.n_obs THEN c.n_obs - 1 ELSE c.k END AS lo_k,
           CASE WHEN c.k = 0 THEN 2 WHEN c.k = c.n_obs THEN c.n_obs ELSE c.k + 1 END AS hi_k
    FROM counted c
),
estimated AS (
    SELECT a.lu_id, a.date, a.reported, a.y, coalesce(a.carried, 0) AS announced,
           CASE WHEN a.n_obs >= 2 THEN greatest(
                    CASE WHEN a.y IS NOT NULL THEN a.y
                         ELSE (hi.oy - lo.oy) / CAST(hi.ox - lo.ox AS DOUBLE) * CAST(a.x - lo.ox AS DOUBLE) + lo.oy END,
                    0.0)
                ELSE coalesce(a.carried, 0) END AS e
    FROM anchored a
    LEFT JOIN observations lo ON lo.lu_id = a.lu_id AND lo.k = a.lo_k
    LEFT JOIN observations hi ON hi.lu_id = a.lu_id AND hi.k = a.hi_k
),
est AS (
    SELECT lu_id, date,
           CAST(round_even(reported, 0) AS BIGINT) AS tested_reported,
           CAST(round_even(announced, 0) AS BIGINT) AS tested_announced,
           CAST(round_even(e, 0) AS BIGINT) - CAST(round_even(announced, 0) AS BIGINT) AS tested_extrapolated,
           CAST(round_even(e, 0) AS BIGINT) AS tested,
           CAST(CASE WHEN y IS NULL THEN 1 ELSE 0 END AS INTEGER) AS tested_is_extrapolated
    FROM estimated
),
geo_pos AS (
    SELECT lu_id, date, tested_reported,
           row_number() OVER (PARTITION BY lu_id ORDER BY date) - 1 AS x,
           CASE WHEN tested_reported > 0 THEN ln(tested_reported) END AS ly
    FROM est
),
geo_k AS (
    SELECT *, count(ly) OVER (PARTITION BY lu_id ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k,
           count(ly) OVER (PARTITION BY lu_id) AS n
    FROM geo_pos
),
geo_obs AS (SELECT lu_id, k, x AS ox, ly AS oy FROM geo_k WHERE ly IS NOT NULL),
geo AS (
    SELECT g.lu_id, g.date,
           CASE WHEN g.tested_reported > 0 THEN CAST(g.tested_reported AS DOUBLE)
                WHEN g.k >= 1 AND g.k < g.n THEN
                    exp((hi.oy - lo.oy) / CAST(hi.ox - lo.ox AS DOUBLE) * CAST(g.x - lo.ox AS DOUBLE) + lo.oy)
           END AS tested_geometric
    FROM geo_k g
    LEFT JOIN geo_obs lo ON lo.lu_id = g.lu_id AND lo.k = g.k
    LEFT JOIN geo_obs hi ON hi.lu_id = g.lu_id AND hi.k = g.k + 1
)
SELECT lu_id, date, tested_geometric FROM geo
