-- After each delivery, the winning row of every leg among all rows delivered so far; a leg's
-- winner changes exactly when the new delivery's row replaces the stored one.
WITH numbered AS (
  SELECT *, substr(src_file, 1, 7) AS delivery, row_number() OVER (
    ORDER BY loaded_at, src_file, QUARTER NULLS FIRST, MONTH NULLS FIRST, DAY_OF_WEEK NULLS FIRST, CARRIER NULLS FIRST, TAIL_NUM NULLS FIRST, ORIGIN NULLS FIRST, DEST_AIRPORT_ID NULLS FIRST, DEST NULLS FIRST, DEP_TIME NULLS FIRST, TAXI_OUT NULLS FIRST, WHEELS_OFF NULLS FIRST, WHEELS_ON NULLS FIRST, TAXI_IN NULLS FIRST, CRS_ARR_TIME NULLS FIRST, ARR_TIME NULLS FIRST, DISTANCE NULLS FIRST) AS place
  FROM (SELECT DISTINCT * FROM flights)
), names AS (SELECT substr(src_file, 1, 7) AS delivery, count(*) AS rows FROM flights GROUP BY 1),
best AS (
  SELECT delivery, FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME, max(place) AS place
  FROM numbered GROUP BY ALL
), state AS (
  SELECT *, max(place) OVER (PARTITION BY FL_DATE, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, CRS_DEP_TIME ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM best
), merged AS (
  SELECT delivery, count(*) FILTER (stored IS NULL) AS inserted, count(*) FILTER (place > stored) AS replaced, count(*) FILTER (place < stored) AS unchanged
  FROM state GROUP BY 1
)
SELECT delivery, rows, inserted, replaced, unchanged, CAST(sum(inserted) OVER (ORDER BY delivery) AS BIGINT) AS table_rows
FROM merged JOIN names USING (delivery)
