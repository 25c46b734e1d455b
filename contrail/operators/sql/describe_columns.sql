WITH features AS (
  SELECT *,
         CAST(Arr_Time_f > CRS_Arr_Time_f AS INTEGER) AS late,
         CAST(Actual_Total_Time > CRS_Total_Time AS INTEGER) AS longerTT
  FROM (
    SELECT *,
           CAST(CRS_Arr_Time_f - CRS_Dep_Time_f AS FLOAT) AS CRS_Total_Time,
           CAST(Arr_Time_f - Dep_Time_f AS FLOAT) AS Actual_Total_Time
    FROM (
      SELECT *,
             CASE WHEN CRS_DEP_TIME > 100 THEN CAST(floor(CRS_DEP_TIME / 100) AS FLOAT) + CAST(CAST(CRS_DEP_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_DEP_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Dep_Time_f,
             CASE WHEN DEP_TIME > 100 THEN CAST(floor(DEP_TIME / 100) AS FLOAT) + CAST(CAST(DEP_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(DEP_TIME AS DOUBLE) / 60 AS FLOAT) END AS Dep_Time_f,
             CASE WHEN CRS_ARR_TIME > 100 THEN CAST(floor(CRS_ARR_TIME / 100) AS FLOAT) + CAST(CAST(CRS_ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(CRS_ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS CRS_Arr_Time_f,
             CASE WHEN ARR_TIME > 100 THEN CAST(floor(ARR_TIME / 100) AS FLOAT) + CAST(CAST(ARR_TIME % 100 AS DOUBLE) / 60 AS FLOAT) ELSE CAST(CAST(ARR_TIME AS DOUBLE) / 60 AS FLOAT) END AS Arr_Time_f
      FROM flights
    ) h
  ) d
)
SELECT 'CRS_Dep_Time_f' AS name, CAST(count(CRS_Dep_Time_f) AS BIGINT) AS count, avg(CAST(CRS_Dep_Time_f AS DOUBLE)) AS mean, stddev_samp(CAST(CRS_Dep_Time_f AS DOUBLE)) AS stddev, min(CAST(CRS_Dep_Time_f AS DOUBLE)) AS min, max(CAST(CRS_Dep_Time_f AS DOUBLE)) AS max FROM features
UNION ALL SELECT 'Dep_Time_f' AS name, CAST(count(Dep_Time_f) AS BIGINT) AS count, avg(CAST(Dep_Time_f AS DOUBLE)) AS mean, stddev_samp(CAST(Dep_Time_f AS DOUBLE)) AS stddev, min(CAST(Dep_Time_f AS DOUBLE)) AS min, max(CAST(Dep_Time_f AS DOUBLE)) AS max FROM features
UNION ALL SELECT 'CRS_Arr_Time_f' AS name, CAST(count(CRS_Arr_Time_f) AS BIGINT) AS count, avg(CAST(CRS_Arr_Time_f AS DOUBLE)) AS mean, stddev_samp(CAST(CRS_Arr_Time_f AS DOUBLE)) AS stddev, min(CAST(CRS_Arr_Time_f AS DOUBLE)) AS min, max(CAST(CRS_Arr_Time_f AS DOUBLE)) AS max FROM features
UNION ALL SELECT 'Arr_Time_f' AS name, CAST(count(Arr_Time_f) AS BIGINT) AS count, avg(CAST(Arr_Time_f AS DOUBLE)) AS mean, stddev_samp(CAST(Arr_Time_f AS DOUBLE)) AS stddev, min(CAST(Arr_Time_f AS DOUBLE)) AS min, max(CAST(Arr_Time_f AS DOUBLE)) AS max FROM features
UNION ALL SELECT 'CRS_Total_Time' AS name, CAST(count(CRS_Total_Time) AS BIGINT) AS count, avg(CAST(CRS_Total_Time AS DOUBLE)) AS mean, stddev_samp(CAST(CRS_Total_Time AS DOUBLE)) AS stddev, min(CAST(CRS_Total_Time AS DOUBLE)) AS min, max(CAST(CRS_Total_Time AS DOUBLE)) AS max FROM features
UNION ALL SELECT 'Actual_Total_Time' AS name, CAST(count(Actual_Total_Time) AS BIGINT) AS count, avg(CAST(Actual_Total_Time AS DOUBLE)) AS mean, stddev_samp(CAST(Actual_Total_Time AS DOUBLE)) AS stddev, min(CAST(Actual_Total_Time AS DOUBLE)) AS min, max(CAST(Actual_Total_Time AS DOUBLE)) AS max FROM features
