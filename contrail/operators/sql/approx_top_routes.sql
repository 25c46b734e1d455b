WITH c AS (SELECT ORIGIN_AIRPORT_ID, DEST_AIRPORT_ID, CAST(count(*) AS BIGINT) AS flights FROM flights GROUP BY 1, 2)
SELECT * FROM c WHERE flights >= 0.01 * (SELECT count(*) FROM flights)
