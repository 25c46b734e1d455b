SELECT src_file, 'loaded_at' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'QUARTER' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE QUARTER IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'MONTH' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE MONTH IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'DAY_OF_WEEK' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DAY_OF_WEEK IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'FL_DATE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FL_DATE IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'AIRLINE_ID' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE AIRLINE_ID IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'CARRIER' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CARRIER IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'TAIL_NUM' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TAIL_NUM IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'FL_NUM' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE FL_NUM IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'ORIGIN_AIRPORT_ID' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ORIGIN_AIRPORT_ID IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'ORIGIN' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ORIGIN IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'DEST_AIRPORT_ID' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DEST_AIRPORT_ID IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'DEST' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DEST IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'CRS_DEP_TIME' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRS_DEP_TIME IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'DEP_TIME' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DEP_TIME IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'TAXI_OUT' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TAXI_OUT IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'WHEELS_OFF' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE WHEELS_OFF IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'WHEELS_ON' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE WHEELS_ON IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'TAXI_IN' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE TAXI_IN IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'CRS_ARR_TIME' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CRS_ARR_TIME IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'ARR_TIME' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE ARR_TIME IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
UNION ALL
SELECT src_file, 'DISTANCE' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE DISTANCE IS NULL) AS BIGINT) AS nulls FROM flights GROUP BY src_file
