WITH lf AS (
  SELECT *, CAST(CASE WHEN ARR_TIME > 100 THEN CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST(CAST(ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(ARR_TIME AS DOUBLE) / 60 AS FLOAT) END > CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS INTEGER) AS late FROM flights
), c AS (
  SELECT NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS TAIL_NUM, CAST(count(*) FILTER (WHERE late = 1) AS BIGINT) AS late_flights, CAST(count(late) AS BIGINT) AS known
  FROM lf WHERE NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY late_flights DESC, TAIL_NUM) AS INTEGER) AS pos, TAIL_NUM, late_flights, known
FROM c ORDER BY late_flights DESC, TAIL_NUM LIMIT 20
