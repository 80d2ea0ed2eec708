SELECT iso_code, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN total_tests > 0 THEN date END) AS BIGINT) AS report_days,
       CAST(count(*) FILTER (WHERE total_tests = 0) AS BIGINT) AS zero_reports
FROM test_reports WHERE iso_code IS NOT NULL GROUP BY iso_code
