SELECT iso_code, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT total_tests) AS BIGINT) AS distinct_total_tests,
       sum(coalesce(total_tests, 0)) AS summed_total_tests
FROM test_reports WHERE iso_code IS NOT NULL GROUP BY iso_code, date HAVING count(*) > 1
