WITH p AS (
  SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, CAST((CASE WHEN (CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) < 0 THEN (CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) + 1440 ELSE (CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) END) - (CASE WHEN (CAST(floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 AS INTEGER) - CAST(floor(DEP_TIME / 100) * 60 + DEP_TIME % 100 AS INTEGER)) < 0 THEN (CAST(floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 AS INTEGER) - CAST(floor(DEP_TIME / 100) * 60 + DEP_TIME % 100 AS INTEGER)) + 1440 ELSE (CAST(floor(ARR_TIME / 100) * 60 + ARR_TIME % 100 AS INTEGER) - CAST(floor(DEP_TIME / 100) * 60 + DEP_TIME % 100 AS INTEGER)) END) AS INTEGER) AS pad FROM flights
  WHERE CRS_DEP_TIME IS NOT NULL AND CRS_ARR_TIME IS NOT NULL AND DEP_TIME IS NOT NULL AND ARR_TIME IS NOT NULL
)
SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, CAST(count(*) AS BIGINT) AS n, avg(pad) AS avg_padding,
       min(pad) AS min_padding, max(pad) AS max_padding
FROM p GROUP BY 1, 2
