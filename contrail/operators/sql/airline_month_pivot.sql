SELECT AIRLINE_ID,
       CAST(count(*) FILTER (WHERE MONTH = 4) AS BIGINT) AS m4,
       CAST(count(*) FILTER (WHERE MONTH = 5) AS BIGINT) AS m5,
       CAST(count(*) FILTER (WHERE MONTH = 6) AS BIGINT) AS m6,
       CAST(count(*) FILTER (WHERE MONTH IS NULL OR MONTH NOT IN (4, 5, 6)) AS BIGINT) AS other,
       CAST(count(*) AS BIGINT) AS total
FROM flights GROUP BY AIRLINE_ID
