WITH per_day AS (
    SELECT iso_code, CAST(date AS DATE) AS date, sum(coalesce(total_tests, 0)) AS reported
    FROM test_reports WHERE iso_code IS NOT NULL GROUP BY iso_code, date
)
SELECT iso_code, date, reported,
       last_value(CASE WHEN reported > 0 THEN reported END IGNORE NULLS)
           OVER (PARTITION BY iso_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tests_last_known
FROM per_day
