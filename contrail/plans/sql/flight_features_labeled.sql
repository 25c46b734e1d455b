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
SELECT f.src_file, CAST(f.loaded_at AS TIMESTAMP) AS loaded_at, f.QUARTER, f.MONTH, f.DAY_OF_WEEK, f.FL_DATE, f.AIRLINE_ID, f.CARRIER, f.TAIL_NUM, f.FL_NUM, f.ORIGIN_AIRPORT_ID, f.ORIGIN, f.DEST_AIRPORT_ID, f.DEST, f.CRS_DEP_TIME, f.DEP_TIME, f.TAXI_OUT, f.WHEELS_OFF, f.WHEELS_ON, f.TAXI_IN, f.CRS_ARR_TIME, f.ARR_TIME, f.DISTANCE,
       f.CRS_Dep_Time_f, f.Dep_Time_f, f.CRS_Arr_Time_f, f.Arr_Time_f, f.CRS_Total_Time, f.Actual_Total_Time, f.late, f.longerTT,
       w.Description AS DOW, m.Description AS MONTH_LABEL, q.Description AS QUARTER_LABEL,
       CASE WHEN contains(a.Description, ': ') THEN regexp_extract(a.Description, '^(.*): .*$', 1) ELSE a.Description END AS AIRLINE_NAME,
       o.Description AS ORIGIN_NAME, t.Description AS DEST_NAME
FROM features f
LEFT JOIN weekday_codes w ON f.DAY_OF_WEEK = w.Code
LEFT JOIN month_codes m ON f.MONTH = m.Code
LEFT JOIN quarter_codes q ON f.QUARTER = q.Code
LEFT JOIN airline_codes a ON f.AIRLINE_ID = a.Code
LEFT JOIN airport_codes o ON f.ORIGIN_AIRPORT_ID = o.Code
LEFT JOIN airport_codes t ON f.DEST_AIRPORT_ID = t.Code
