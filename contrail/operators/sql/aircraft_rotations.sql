WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS d, NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS t FROM (SELECT DISTINCT * FROM flights) x
), ok AS (SELECT * FROM dated WHERE d IS NOT NULL AND t IS NOT NULL), seqd AS (
  SELECT *, row_number() OVER w AS seq,
         lag(DEST_AIRPORT_ID) OVER w AS prev_dest,
         CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER) - lag(CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER)) OVER w AS ground_min
  FROM ok
  WINDOW w AS (PARTITION BY d, t ORDER BY CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER), AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, loaded_at)
)
SELECT d AS FL_DATE, t AS TAIL_NUM, CAST(seq AS INTEGER) AS seq, AIRLINE_ID, FL_NUM, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID,
       CAST(loaded_at AS TIMESTAMP) AS loaded_at, prev_dest, CAST(ground_min AS INTEGER) AS ground_min
FROM seqd
