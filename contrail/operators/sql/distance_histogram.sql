WITH c AS (SELECT CAST(floor(DISTANCE / 250) * 250 AS DOUBLE) AS bucket, CAST(count(*) AS BIGINT) AS flights FROM flights GROUP BY 1)
SELECT bucket, flights, CAST(flights AS DOUBLE) / sum(flights) OVER () AS share FROM c
