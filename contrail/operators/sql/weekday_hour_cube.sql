WITH h AS (SELECT DAY_OF_WEEK, CAST(floor(CRS_DEP_TIME / 100) AS INTEGER) AS hour FROM flights)
SELECT 'both' AS grouping, DAY_OF_WEEK, hour, CAST(count(*) AS BIGINT) AS flights FROM h GROUP BY DAY_OF_WEEK, hour
UNION ALL SELECT 'weekday', DAY_OF_WEEK, CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM h GROUP BY DAY_OF_WEEK
UNION ALL SELECT 'hour', CAST(NULL AS INTEGER), hour, CAST(count(*) AS BIGINT) FROM h GROUP BY hour
UNION ALL SELECT 'none', CAST(NULL AS INTEGER), CAST(NULL AS INTEGER), CAST(count(*) AS BIGINT) FROM h
