WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS d, NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS t FROM (SELECT DISTINCT * FROM flights) x
), ok AS (SELECT * FROM dated WHERE d IS NOT NULL AND t IS NOT NULL)
SELECT a.d AS FL_DATE, a.AIRLINE_ID, a.FL_NUM, a.t AS TAIL_NUM, a.ORIGIN_AIRPORT_ID AS FROM_AIRPORT_ID,
       a.DEST_AIRPORT_ID AS VIA_AIRPORT_ID, b.DEST_AIRPORT_ID AS TO_AIRPORT_ID,
       CAST(floor(a.CRS_ARR_TIME / 100) * 60 + a.CRS_ARR_TIME % 100 AS INTEGER) AS ARR_MIN, CAST(floor(b.CRS_DEP_TIME / 100) * 60 + b.CRS_DEP_TIME % 100 AS INTEGER) AS DEP_MIN
FROM ok a JOIN ok b
  ON a.d = b.d AND a.AIRLINE_ID = b.AIRLINE_ID AND a.FL_NUM = b.FL_NUM AND a.t = b.t
 AND a.DEST_AIRPORT_ID = b.ORIGIN_AIRPORT_ID
WHERE a.CRS_DEP_TIME IS NOT NULL AND a.CRS_ARR_TIME IS NOT NULL AND b.CRS_DEP_TIME IS NOT NULL AND b.CRS_ARR_TIME IS NOT NULL
  AND CAST(floor(a.CRS_ARR_TIME / 100) * 60 + a.CRS_ARR_TIME % 100 AS INTEGER) < CAST(floor(b.CRS_DEP_TIME / 100) * 60 + b.CRS_DEP_TIME % 100 AS INTEGER)
