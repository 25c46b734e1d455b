WITH legs AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS dt
  FROM flights
  WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY dt, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME
    ORDER BY loaded_at DESC, src_file DESC NULLS LAST, QUARTER DESC NULLS LAST, MONTH DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, FL_DATE DESC, CARRIER DESC NULLS LAST, TAIL_NUM DESC NULLS LAST, ORIGIN DESC NULLS LAST, DEST_AIRPORT_ID DESC NULLS LAST, DEST DESC NULLS LAST, DEP_TIME DESC NULLS LAST, TAXI_OUT DESC NULLS LAST, WHEELS_OFF DESC NULLS LAST, WHEELS_ON DESC NULLS LAST, TAXI_IN DESC NULLS LAST, CRS_ARR_TIME DESC NULLS LAST, ARR_TIME DESC NULLS LAST, DISTANCE DESC NULLS LAST) = 1
), clean AS (
SELECT src_file, CAST(loaded_at AS TIMESTAMP) AS loaded_at, CAST(quarter(dt) AS INTEGER) AS QUARTER, CAST(month(dt) AS INTEGER) AS MONTH, CAST(isodow(dt) AS INTEGER) AS DAY_OF_WEEK, dt AS FL_DATE,
  AIRLINE_ID, CARRIER, nullif(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS TAIL_NUM, FL_NUM, ORIGIN_AIRPORT_ID, ORIGIN, DEST_AIRPORT_ID, DEST, CRS_DEP_TIME,
  CASE WHEN DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60 THEN DEP_TIME END AS DEP_TIME, TAXI_OUT, CASE WHEN WHEELS_OFF BETWEEN 0 AND 2400 AND WHEELS_OFF % 100 < 60 THEN WHEELS_OFF END AS WHEELS_OFF, CASE WHEN WHEELS_ON BETWEEN 0 AND 2400 AND WHEELS_ON % 100 < 60 THEN WHEELS_ON END AS WHEELS_ON, TAXI_IN, CRS_ARR_TIME, CASE WHEN ARR_TIME BETWEEN 0 AND 2400 AND ARR_TIME % 100 < 60 THEN ARR_TIME END AS ARR_TIME, DISTANCE,
  CASE WHEN DEP_TIME IS NULL THEN 'cancelled' WHEN ARR_TIME IS NULL THEN 'diverted' ELSE 'flown' END AS status
FROM legs
), legs_due AS (
  SELECT row_number() OVER () AS id, AIRLINE_ID, DEST_AIRPORT_ID, CRS_ARR_TIME // 100 AS hour, CAST((CASE WHEN ARR_TIME > 100 THEN CAST(CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST((ARR_TIME % 100) / 60 AS FLOAT) AS FLOAT) ELSE CAST(ARR_TIME / 60 AS FLOAT) END) > (CASE WHEN CRS_ARR_TIME > 100 THEN CAST(CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST((CRS_ARR_TIME % 100) / 60 AS FLOAT) AS FLOAT) ELSE CAST(CRS_ARR_TIME / 60 AS FLOAT) END) AS INTEGER) AS late,
    CASE WHEN CRS_ARR_TIME < CRS_DEP_TIME THEN FL_DATE + 1 ELSE FL_DATE END AS due
  FROM clean WHERE CAST((CASE WHEN ARR_TIME > 100 THEN CAST(CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST((ARR_TIME % 100) / 60 AS FLOAT) AS FLOAT) ELSE CAST(ARR_TIME / 60 AS FLOAT) END) > (CASE WHEN CRS_ARR_TIME > 100 THEN CAST(CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST((CRS_ARR_TIME % 100) / 60 AS FLOAT) AS FLOAT) ELSE CAST(CRS_ARR_TIME / 60 AS FLOAT) END) AS INTEGER) IS NOT NULL
), expected AS (
  SELECT a.id, avg(b.late) AS expected FROM legs_due a JOIN legs_due b ON a.due = b.due AND a.DEST_AIRPORT_ID = b.DEST_AIRPORT_ID AND a.hour = b.hour AND a.AIRLINE_ID <> b.AIRLINE_ID
  GROUP BY 1
)
SELECT AIRLINE_ID, count(*) AS legs, avg(late) AS late_rate, count(expected) AS compared, count(*) FILTER (late = 1 AND expected IS NOT NULL) AS compared_late,
  coalesce(sum(expected), 0) AS expected_late, CASE WHEN sum(expected) > 0 THEN count(*) FILTER (late = 1 AND expected IS NOT NULL) / sum(expected) END AS ratio
FROM legs_due LEFT JOIN expected USING (id) GROUP BY 1
