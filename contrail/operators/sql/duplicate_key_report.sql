WITH v AS (
  SELECT src_file, loaded_at, QUARTER, MONTH, DAY_OF_WEEK, FL_DATE, AIRLINE_ID, CARRIER, TAIL_NUM, FL_NUM, ORIGIN_AIRPORT_ID, ORIGIN, DEST_AIRPORT_ID, DEST, CRS_DEP_TIME, DEP_TIME, TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN, CRS_ARR_TIME, ARR_TIME, DISTANCE, count(*) AS copies FROM flights GROUP BY ALL
), flagged AS (
  SELECT v.*, EXISTS (
    SELECT 1 FROM v e
    WHERE e.FL_DATE = v.FL_DATE AND e.AIRLINE_ID = v.AIRLINE_ID AND e.FL_NUM = v.FL_NUM
      AND e.ORIGIN_AIRPORT_ID = v.ORIGIN_AIRPORT_ID AND e.CRS_DEP_TIME = v.CRS_DEP_TIME
      AND e.loaded_at < v.loaded_at
      AND ((e.QUARTER, e.MONTH, e.DAY_OF_WEEK, e.FL_DATE, e.AIRLINE_ID, e.CARRIER, e.TAIL_NUM, e.FL_NUM, e.ORIGIN_AIRPORT_ID, e.ORIGIN, e.DEST_AIRPORT_ID, e.DEST, e.CRS_DEP_TIME, e.DEP_TIME, e.TAXI_OUT, e.WHEELS_OFF, e.WHEELS_ON, e.TAXI_IN, e.CRS_ARR_TIME, e.ARR_TIME, e.DISTANCE)) IS DISTINCT FROM ((v.QUARTER, v.MONTH, v.DAY_OF_WEEK, v.FL_DATE, v.AIRLINE_ID, v.CARRIER, v.TAIL_NUM, v.FL_NUM, v.ORIGIN_AIRPORT_ID, v.ORIGIN, v.DEST_AIRPORT_ID, v.DEST, v.CRS_DEP_TIME, v.DEP_TIME, v.TAXI_OUT, v.WHEELS_OFF, v.WHEELS_ON, v.TAXI_IN, v.CRS_ARR_TIME, v.ARR_TIME, v.DISTANCE))
  ) AS revision FROM v
)
SELECT src_file, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies - 1) AS BIGINT) AS exact_repeats,
       CAST(sum(CASE WHEN revision THEN copies ELSE 0 END) AS BIGINT) AS revisions,
       CAST(count(DISTINCT (FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME)) AS BIGINT) AS keys
FROM flagged GROUP BY src_file
