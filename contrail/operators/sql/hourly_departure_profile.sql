WITH lf AS (
  SELECT *, CAST(CASE WHEN ARR_TIME > 100 THEN CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST(CAST(ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(ARR_TIME AS DOUBLE) / 60 AS FLOAT) END > CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS INTEGER) AS late FROM flights
)
SELECT CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS flights, CASE WHEN count(late) > 0 THEN CAST(count(*) FILTER (WHERE late = 1) AS DOUBLE) / count(late) END AS late_rate
FROM lf GROUP BY CAST(floor(CRS_DEP_TIME / 100) AS INTEGER)
