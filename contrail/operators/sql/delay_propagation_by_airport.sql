-- Turns of an aircraft at an airport and how often a late inbound leg left late again.
WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS d, NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS t FROM (SELECT DISTINCT * FROM flights) x
), ok AS (
  SELECT *, CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER) AS dep_min,
         (((CAST(floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER)) + 720) % 1440 + 1440) % 1440 - 720 AS in_delay,
         (((CAST(floor(DEP_TIME / 100) * 60 + DEP_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) + 720) % 1440 + 1440) % 1440 - 720 AS out_delay
  FROM dated WHERE d IS NOT NULL AND t IS NOT NULL
), seq AS (
  SELECT ORIGIN_AIRPORT_ID, out_delay,
         lag(DEST_AIRPORT_ID) OVER w AS prev_dest, lag(in_delay) OVER w AS prev_in
  FROM ok
  WINDOW w AS (PARTITION BY d, t ORDER BY dep_min, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, loaded_at)
)
SELECT ORIGIN_AIRPORT_ID AS airport_id, CAST(count(*) AS BIGINT) AS turns,
       CAST(count(*) FILTER (WHERE prev_in > 15) AS BIGINT) AS late_inbound,
       CAST(count(*) FILTER (WHERE prev_in > 15 AND out_delay > 15) AS BIGINT) AS propagated,
       CASE WHEN count(*) FILTER (WHERE prev_in > 15) > 0
            THEN CAST(count(*) FILTER (WHERE prev_in > 15 AND out_delay > 15) AS DOUBLE) / count(*) FILTER (WHERE prev_in > 15) END AS propagation_rate
FROM seq WHERE prev_dest = ORIGIN_AIRPORT_ID
GROUP BY ORIGIN_AIRPORT_ID
