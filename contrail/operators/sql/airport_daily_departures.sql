SELECT ORIGIN_AIRPORT_ID, CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END AS FL_DATE, CAST(count(*) AS BIGINT) AS scheduled, CAST(count(DEP_TIME) AS BIGINT) AS operated
FROM flights WHERE CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END IS NOT NULL GROUP BY 1, 2
