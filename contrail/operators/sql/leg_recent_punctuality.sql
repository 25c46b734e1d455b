WITH legs AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS dt
  FROM flights
  WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME
    ORDER BY loaded_at DESC, src_file DESC NULLS LAST, QUARTER DESC NULLS LAST, MONTH DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, FL_DATE DESC, CARRIER DESC NULLS LAST, TAIL_NUM DESC NULLS LAST, ORIGIN DESC NULLS LAST, DEST_AIRPORT_ID DESC NULLS LAST, DEST DESC NULLS LAST, DEP_TIME DESC NULLS LAST, TAXI_OUT DESC NULLS LAST, WHEELS_OFF DESC NULLS LAST, WHEELS_ON DESC NULLS LAST, TAXI_IN DESC NULLS LAST, CRS_ARR_TIME DESC NULLS LAST, ARR_TIME DESC NULLS LAST, DISTANCE DESC NULLS LAST) = 1
), marked AS (SELECT row_number() OVER () AS id, *, CAST((CASE WHEN ARR_TIME > 100 THEN CAST(CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST((ARR_TIME % 100) / 60 AS FLOAT) AS FLOAT) ELSE CAST(ARR_TIME / 60 AS FLOAT) END) > (CASE WHEN CRS_ARR_TIME > 100 THEN CAST(CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST((CRS_ARR_TIME % 100) / 60 AS FLOAT) AS FLOAT) ELSE CAST(CRS_ARR_TIME / 60 AS FLOAT) END) AS INTEGER) AS late FROM legs),
route AS (
  SELECT a.id, count(b.late) AS route_known, avg(b.late) AS route_late_rate
  FROM marked a LEFT JOIN marked b ON b.ORIGIN_AIRPORT_ID = a.ORIGIN_AIRPORT_ID AND b.DEST_AIRPORT_ID = a.DEST_AIRPORT_ID AND a.dt - b.dt BETWEEN 1 AND 28 GROUP BY a.id
), flight AS (
  SELECT a.id, count(b.late) AS flight_known, avg(b.late) AS flight_late_rate
  FROM marked a LEFT JOIN marked b ON b.ORIGIN_AIRPORT_ID = a.ORIGIN_AIRPORT_ID AND b.DEST_AIRPORT_ID = a.DEST_AIRPORT_ID AND b.AIRLINE_ID = a.AIRLINE_ID AND b.FL_NUM = a.FL_NUM AND a.dt - b.dt BETWEEN 1 AND 28 GROUP BY a.id
)
SELECT FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME, DEST_AIRPORT_ID, late, route_known, route_late_rate, flight_known, flight_late_rate
FROM marked JOIN route USING (id) JOIN flight USING (id)
