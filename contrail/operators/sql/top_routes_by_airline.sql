WITH c AS (SELECT AIRLINE_ID, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, CAST(count(*) AS BIGINT) AS flights FROM flights GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY AIRLINE_ID ORDER BY flights DESC, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID) AS pos FROM c)
SELECT AIRLINE_ID, CAST(pos AS INTEGER) AS pos, ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, flights FROM r WHERE pos <= 5
