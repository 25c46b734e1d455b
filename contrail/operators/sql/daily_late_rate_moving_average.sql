WITH lf AS (
  SELECT *, CAST(CASE WHEN ARR_TIME > 100 THEN CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST(CAST(ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(ARR_TIME AS DOUBLE) / 60 AS FLOAT) END > CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS INTEGER) AS late FROM flights
), c AS (
  SELECT AIRLINE_ID, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS FL_DATE, CAST(count(late) AS BIGINT) AS known,
         CAST(count(*) FILTER (WHERE late = 1) AS BIGINT) AS late_flights
  FROM lf WHERE CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
)
SELECT a.AIRLINE_ID, a.FL_DATE, a.known, a.late_flights, CASE WHEN a.known > 0 THEN CAST(a.late_flights AS DOUBLE) / a.known END AS late_rate,
       (SELECT CASE WHEN sum(b.known) > 0 THEN CAST(sum(b.late_flights) AS DOUBLE) / sum(b.known) END FROM c b
         WHERE b.AIRLINE_ID = a.AIRLINE_ID AND b.FL_DATE BETWEEN a.FL_DATE - 6 AND a.FL_DATE) AS avg7
FROM c a
