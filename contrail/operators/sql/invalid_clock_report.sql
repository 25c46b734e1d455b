SELECT 'CRS_DEP_TIME' AS "column", CAST(count(*) FILTER (WHERE CRS_DEP_TIME IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE CRS_DEP_TIME = 2400) AS BIGINT) AS midnight_2400,
       CAST(count(*) FILTER (WHERE CRS_DEP_TIME < 0 OR CRS_DEP_TIME > 2400 OR CRS_DEP_TIME % 100 >= 60) AS BIGINT) AS invalid,
       min(CRS_DEP_TIME) AS min, max(CRS_DEP_TIME) AS max FROM flights
UNION ALL
SELECT 'DEP_TIME' AS "column", CAST(count(*) FILTER (WHERE DEP_TIME IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE DEP_TIME = 2400) AS BIGINT) AS midnight_2400,
       CAST(count(*) FILTER (WHERE DEP_TIME < 0 OR DEP_TIME > 2400 OR DEP_TIME % 100 >= 60) AS BIGINT) AS invalid,
       min(DEP_TIME) AS min, max(DEP_TIME) AS max FROM flights
UNION ALL
SELECT 'WHEELS_OFF' AS "column", CAST(count(*) FILTER (WHERE WHEELS_OFF IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE WHEELS_OFF = 2400) AS BIGINT) AS midnight_2400,
       CAST(count(*) FILTER (WHERE WHEELS_OFF < 0 OR WHEELS_OFF > 2400 OR WHEELS_OFF % 100 >= 60) AS BIGINT) AS invalid,
       min(WHEELS_OFF) AS min, max(WHEELS_OFF) AS max FROM flights
UNION ALL
SELECT 'WHEELS_ON' AS "column", CAST(count(*) FILTER (WHERE WHEELS_ON IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE WHEELS_ON = 2400) AS BIGINT) AS midnight_2400,
       CAST(count(*) FILTER (WHERE WHEELS_ON < 0 OR WHEELS_ON > 2400 OR WHEELS_ON % 100 >= 60) AS BIGINT) AS invalid,
       min(WHEELS_ON) AS min, max(WHEELS_ON) AS max FROM flights
UNION ALL
SELECT 'CRS_ARR_TIME' AS "column", CAST(count(*) FILTER (WHERE CRS_ARR_TIME IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE CRS_ARR_TIME = 2400) AS BIGINT) AS midnight_2400,
       CAST(count(*) FILTER (WHERE CRS_ARR_TIME < 0 OR CRS_ARR_TIME > 2400 OR CRS_ARR_TIME % 100 >= 60) AS BIGINT) AS invalid,
       min(CRS_ARR_TIME) AS min, max(CRS_ARR_TIME) AS max FROM flights
UNION ALL
SELECT 'ARR_TIME' AS "column", CAST(count(*) FILTER (WHERE ARR_TIME IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE ARR_TIME = 2400) AS BIGINT) AS midnight_2400,
       CAST(count(*) FILTER (WHERE ARR_TIME < 0 OR ARR_TIME > 2400 OR ARR_TIME % 100 >= 60) AS BIGINT) AS invalid,
       min(ARR_TIME) AS min, max(ARR_TIME) AS max FROM flights
