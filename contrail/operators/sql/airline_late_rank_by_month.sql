WITH lf AS (
  SELECT *, CAST(CASE WHEN ARR_TIME > 100 THEN CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST(CAST(ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(ARR_TIME AS DOUBLE) / 60 AS FLOAT) END > CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS INTEGER) AS late FROM flights
), c AS (
  SELECT MONTH, AIRLINE_ID, CAST(count(late) AS BIGINT) AS known,
         CAST(count(*) FILTER (WHERE late = 1) AS DOUBLE) / count(late) AS late_rate
  FROM lf WHERE MONTH IS NOT NULL GROUP BY MONTH, AIRLINE_ID HAVING count(late) > 0
)
SELECT MONTH, AIRLINE_ID, known, late_rate, CAST(rank() OVER (PARTITION BY MONTH ORDER BY late_rate DESC) AS INTEGER) AS rank FROM c
