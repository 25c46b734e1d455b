SELECT AIRLINE_ID, CAST(sum(1) AS BIGINT) AS total FROM flights GROUP BY AIRLINE_ID
