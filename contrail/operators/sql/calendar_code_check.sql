WITH d AS (SELECT src_file, MONTH, QUARTER, DAY_OF_WEEK, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS dt FROM flights),
c AS (
  SELECT src_file, 'date_unreadable' AS "check" FROM d WHERE dt IS NULL
  UNION ALL SELECT src_file, 'month' FROM d WHERE dt IS NOT NULL AND (MONTH IS NULL OR MONTH <> month(dt))
  UNION ALL SELECT src_file, 'quarter' FROM d WHERE dt IS NOT NULL AND (QUARTER IS NULL OR QUARTER <> quarter(dt))
  UNION ALL SELECT src_file, 'weekday' FROM d WHERE dt IS NOT NULL AND DAY_OF_WEEK IS DISTINCT FROM isodow(dt)
)
SELECT src_file, "check", CAST(count(*) AS BIGINT) AS rows FROM c GROUP BY 1, 2
