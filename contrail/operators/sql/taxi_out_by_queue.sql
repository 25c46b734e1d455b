WITH legs AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS dt
  FROM flights
  WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME
    ORDER BY loaded_at DESC, src_file DESC NULLS LAST, QUARTER DESC NULLS LAST, MONTH DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, FL_DATE DESC, CARRIER DESC NULLS LAST, TAIL_NUM DESC NULLS LAST, ORIGIN DESC NULLS LAST, DEST_AIRPORT_ID DESC NULLS LAST, DEST DESC NULLS LAST, DEP_TIME DESC NULLS LAST, TAXI_OUT DESC NULLS LAST, WHEELS_OFF DESC NULLS LAST, WHEELS_ON DESC NULLS LAST, TAXI_IN DESC NULLS LAST, CRS_ARR_TIME DESC NULLS LAST, ARR_TIME DESC NULLS LAST, DISTANCE DESC NULLS LAST) = 1
), taxiing AS (
  SELECT row_number() OVER () AS id, ORIGIN_AIRPORT_ID, TAXI_OUT, (dt - DATE '1970-01-01') * 1440 + (CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100) + ((((DEP_TIME // 100 * 60 + DEP_TIME % 100) - (CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100) + 720) % 1440 + 1440) % 1440 - 720) AS gate
  FROM legs WHERE DEP_TIME IS NOT NULL AND TAXI_OUT IS NOT NULL
), queued AS (
  SELECT a.id, any_value(a.ORIGIN_AIRPORT_ID) AS ORIGIN_AIRPORT_ID, any_value(a.TAXI_OUT) AS taxi, count(b.id) AS queue
  FROM taxiing a LEFT JOIN taxiing b ON a.ORIGIN_AIRPORT_ID = b.ORIGIN_AIRPORT_ID AND a.id <> b.id AND b.gate <= a.gate AND a.gate < b.gate + b.TAXI_OUT
  GROUP BY a.id
)
SELECT ORIGIN_AIRPORT_ID, queue, count(*) AS legs, avg(taxi) AS avg_taxi_out FROM queued GROUP BY 1, 2
