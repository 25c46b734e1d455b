WITH legs AS (
  SELECT CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS dt,
    bool_and(substr(src_file, 1, 7) > strftime(dt, '%Y-%m')) AS late, min(epoch_us(loaded_at)) AS loaded
  FROM flights GROUP BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME
), dated AS (
  SELECT CAST(date_trunc('month', dt) AS DATE) AS month, late, (loaded - epoch_us(date_trunc('month', dt) + INTERVAL 1 MONTH)) / 86400e6 AS days
  FROM legs WHERE dt IS NOT NULL
)
SELECT month, count(*) AS legs, count(*) FILTER (late) AS late_legs, count(*) FILTER (NOT late) / count(*) AS complete_share, avg(days) FILTER (late) AS avg_days, max(days) FILTER (late) AS max_days
FROM dated GROUP BY 1
