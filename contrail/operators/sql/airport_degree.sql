WITH ids AS (SELECT ORIGIN_AIRPORT_ID AS airport_id FROM flights UNION SELECT DEST_AIRPORT_ID FROM flights),
o AS (SELECT ORIGIN_AIRPORT_ID AS airport_id, count(DISTINCT DEST_AIRPORT_ID) AS n FROM flights GROUP BY 1),
i AS (SELECT DEST_AIRPORT_ID AS airport_id, count(DISTINCT ORIGIN_AIRPORT_ID) AS n FROM flights GROUP BY 1)
SELECT ids.airport_id, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree
FROM ids LEFT JOIN o ON ids.airport_id = o.airport_id LEFT JOIN i ON ids.airport_id = i.airport_id
WHERE ids.airport_id IS NOT NULL
