WITH dated AS (
  SELECT *, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS d, NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS t FROM (SELECT DISTINCT * FROM flights) x
), ok AS (SELECT * FROM dated WHERE d IS NOT NULL AND t IS NOT NULL)
SELECT t AS TAIL_NUM, d AS FL_DATE, CAST(count(*) AS BIGINT) AS legs,
       CAST(sum((CASE WHEN (CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) < 0 THEN (CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) + 1440 ELSE (CAST(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100 AS INTEGER) - CAST(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100 AS INTEGER)) END)) AS BIGINT) AS block_minutes,
       CAST(count(DISTINCT AIRLINE_ID) AS BIGINT) AS airlines
FROM ok GROUP BY t, d
