WITH legs AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS dt
  FROM flights
  WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME
    ORDER BY loaded_at DESC, src_file DESC NULLS LAST, QUARTER DESC NULLS LAST, MONTH DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, FL_DATE DESC, CARRIER DESC NULLS LAST, TAIL_NUM DESC NULLS LAST, ORIGIN DESC NULLS LAST, DEST_AIRPORT_ID DESC NULLS LAST, DEST DESC NULLS LAST, DEP_TIME DESC NULLS LAST, TAXI_OUT DESC NULLS LAST, WHEELS_OFF DESC NULLS LAST, WHEELS_ON DESC NULLS LAST, TAXI_IN DESC NULLS LAST, CRS_ARR_TIME DESC NULLS LAST, ARR_TIME DESC NULLS LAST, DISTANCE DESC NULLS LAST) = 1
), tailed AS (
  SELECT *, nullif(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS tail, (CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100) AS dep, (CRS_ARR_TIME // 100 * 60 + CRS_ARR_TIME % 100) AS arr FROM legs
), ordered AS (
  SELECT *, lag(DEST_AIRPORT_ID) OVER w AS last_dest, lag(dep) OVER w AS last_dep, lag(arr) OVER w AS last_arr
  FROM tailed WHERE tail IS NOT NULL
  WINDOW w AS (PARTITION BY dt, tail ORDER BY dep, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME, FL_DATE)
), taxi AS (
  SELECT airport_id, i.taxi_in + o.taxi_out AS usual_taxi
  FROM (SELECT DEST_AIRPORT_ID AS airport_id, median(TAXI_IN) AS taxi_in FROM legs GROUP BY 1) i
  JOIN (SELECT ORIGIN_AIRPORT_ID AS airport_id, median(TAXI_OUT) AS taxi_out FROM legs GROUP BY 1) o USING (airport_id)
)
SELECT ORIGIN_AIRPORT_ID AS airport_id, CAST(CRS_DEP_TIME // 100 AS INTEGER) AS hour, count(*) AS turns, any_value(usual_taxi) AS usual_taxi,
  CASE WHEN any_value(usual_taxi) IS NOT NULL THEN count(*) FILTER (dep - last_arr < usual_taxi) END AS short_turns
FROM ordered LEFT JOIN taxi ON airport_id = ORIGIN_AIRPORT_ID
WHERE last_dest = ORIGIN_AIRPORT_ID AND last_arr >= last_dep AND dep >= last_arr
GROUP BY 1, 2
