WITH p AS (SELECT AIRLINE_ID, CARRIER, CAST(count(*) AS BIGINT) AS rows FROM flights GROUP BY AIRLINE_ID, CARRIER),
l AS (SELECT Code, CASE WHEN contains(Description, ': ') THEN regexp_extract(Description, '^.*: (.*)$', 1) END AS lookup_code FROM airline_codes)
SELECT p.AIRLINE_ID, p.CARRIER, p.rows, l.lookup_code,
       CASE WHEN l.lookup_code IS NULL THEN 'missing' WHEN p.CARRIER = l.lookup_code THEN 'match' ELSE 'mismatch' END AS status
FROM p LEFT JOIN l ON p.AIRLINE_ID = l.Code
