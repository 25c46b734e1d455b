WITH loads AS (
  SELECT *, to_json([coalesce(CAST(QUARTER AS VARCHAR), '<missing>'), coalesce(CAST(MONTH AS VARCHAR), '<missing>'), coalesce(CAST(DAY_OF_WEEK AS VARCHAR), '<missing>'), coalesce(CAST(FL_DATE AS VARCHAR), '<missing>'), coalesce(CAST(AIRLINE_ID AS VARCHAR), '<missing>'), coalesce(CAST(CARRIER AS VARCHAR), '<missing>'), coalesce(CAST(TAIL_NUM AS VARCHAR), '<missing>'), coalesce(CAST(FL_NUM AS VARCHAR), '<missing>'), coalesce(CAST(ORIGIN_AIRPORT_ID AS VARCHAR), '<missing>'), coalesce(CAST(ORIGIN AS VARCHAR), '<missing>'), coalesce(CAST(DEST_AIRPORT_ID AS VARCHAR), '<missing>'), coalesce(CAST(DEST AS VARCHAR), '<missing>'), coalesce(CAST(CRS_DEP_TIME AS VARCHAR), '<missing>'), coalesce(CAST(DEP_TIME AS VARCHAR), '<missing>'), coalesce(CAST(TAXI_OUT AS VARCHAR), '<missing>'), coalesce(CAST(WHEELS_OFF AS VARCHAR), '<missing>'), coalesce(CAST(WHEELS_ON AS VARCHAR), '<missing>'), coalesce(CAST(TAXI_IN AS VARCHAR), '<missing>'), coalesce(CAST(CRS_ARR_TIME AS VARCHAR), '<missing>'), coalesce(CAST(ARR_TIME AS VARCHAR), '<missing>'), coalesce(CAST(DISTANCE AS VARCHAR), '<missing>')]) AS content
  FROM flights
  QUALIFY row_number() OVER (PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME, loaded_at ORDER BY loaded_at DESC, src_file DESC NULLS LAST, QUARTER DESC NULLS LAST, MONTH DESC NULLS LAST, DAY_OF_WEEK DESC NULLS LAST, FL_DATE DESC, CARRIER DESC NULLS LAST, TAIL_NUM DESC NULLS LAST, ORIGIN DESC NULLS LAST, DEST_AIRPORT_ID DESC NULLS LAST, DEST DESC NULLS LAST, DEP_TIME DESC NULLS LAST, TAXI_OUT DESC NULLS LAST, WHEELS_OFF DESC NULLS LAST, WHEELS_ON DESC NULLS LAST, TAXI_IN DESC NULLS LAST, CRS_ARR_TIME DESC NULLS LAST, ARR_TIME DESC NULLS LAST, DISTANCE DESC NULLS LAST) = 1
), opened AS (
  SELECT * FROM loads
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME ORDER BY loaded_at)
)
SELECT src_file, QUARTER, MONTH, DAY_OF_WEEK, FL_DATE, AIRLINE_ID, CARRIER, TAIL_NUM, FL_NUM, ORIGIN_AIRPORT_ID, ORIGIN, DEST_AIRPORT_ID, DEST, CRS_DEP_TIME, DEP_TIME, TAXI_OUT, WHEELS_OFF, WHEELS_ON, TAXI_IN, CRS_ARR_TIME, ARR_TIME, DISTANCE, CAST(row_number() OVER w AS INTEGER) AS version, CAST(loaded_at AS TIMESTAMP) AS valid_from, CAST(lead(loaded_at) OVER w AS TIMESTAMP) AS valid_to
FROM opened WINDOW w AS (PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME ORDER BY loaded_at)
