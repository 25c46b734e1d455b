WITH parsed AS (
  SELECT file_name, line_no, line, t, v,
         t <> '' AND len(f) = 22 AND f[22] = ''
         AND (v[1] = '' OR TRY_CAST(v[1] AS INTEGER) IS NOT NULL) AND (v[2] = '' OR TRY_CAST(v[2] AS INTEGER) IS NOT NULL) AND (v[3] = '' OR TRY_CAST(v[3] AS INTEGER) IS NOT NULL) AND (v[5] = '' OR TRY_CAST(v[5] AS INTEGER) IS NOT NULL) AND (v[8] = '' OR TRY_CAST(v[8] AS INTEGER) IS NOT NULL) AND (v[9] = '' OR TRY_CAST(v[9] AS INTEGER) IS NOT NULL) AND (v[11] = '' OR TRY_CAST(v[11] AS INTEGER) IS NOT NULL) AND (v[13] = '' OR TRY_CAST(v[13] AS INTEGER) IS NOT NULL) AND (v[14] = '' OR TRY_CAST(v[14] AS INTEGER) IS NOT NULL) AND (v[15] = '' OR TRY_CAST(v[15] AS DOUBLE) IS NOT NULL) AND (v[16] = '' OR TRY_CAST(v[16] AS INTEGER) IS NOT NULL) AND (v[17] = '' OR TRY_CAST(v[17] AS INTEGER) IS NOT NULL) AND (v[18] = '' OR TRY_CAST(v[18] AS DOUBLE) IS NOT NULL) AND (v[19] = '' OR TRY_CAST(v[19] AS INTEGER) IS NOT NULL) AND (v[20] = '' OR TRY_CAST(v[20] AS INTEGER) IS NOT NULL) AND (v[21] = '' OR TRY_CAST(v[21] AS DOUBLE) IS NOT NULL) AS ok
  FROM (
    SELECT *, list_transform(f, lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS v
    FROM (SELECT file_name, line_no, line, t, string_split(t, ',') AS f
          FROM (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM flight_lines) a) b
  ) c
), classified AS (
  SELECT *, CASE WHEN t = 'QUARTER,MONTH,DAY_OF_WEEK,FL_DATE,AIRLINE_ID,CARRIER,TAIL_NUM,FL_NUM,ORIGIN_AIRPORT_ID,ORIGIN,DEST_AIRPORT_ID,DEST,CRS_DEP_TIME,DEP_TIME,TAXI_OUT,WHEELS_OFF,WHEELS_ON,TAXI_IN,CRS_ARR_TIME,ARR_TIME,DISTANCE,' THEN 'header' WHEN t = '' THEN 'empty' WHEN ok THEN 'valid' ELSE 'bad' END AS status
  FROM parsed
), typed AS (
  SELECT file_name, line_no, TRY_CAST(nullif(v[1], '') AS INTEGER) AS QUARTER, TRY_CAST(nullif(v[2], '') AS INTEGER) AS MONTH, TRY_CAST(nullif(v[3], '') AS INTEGER) AS DAY_OF_WEEK, TRY_CAST(nullif(v[4], '') AS VARCHAR) AS FL_DATE, TRY_CAST(nullif(v[5], '') AS INTEGER) AS AIRLINE_ID, TRY_CAST(nullif(v[6], '') AS VARCHAR) AS CARRIER, TRY_CAST(nullif(v[7], '') AS VARCHAR) AS TAIL_NUM, TRY_CAST(nullif(v[8], '') AS INTEGER) AS FL_NUM, TRY_CAST(nullif(v[9], '') AS INTEGER) AS ORIGIN_AIRPORT_ID, TRY_CAST(nullif(v[10], '') AS VARCHAR) AS ORIGIN, TRY_CAST(nullif(v[11], '') AS INTEGER) AS DEST_AIRPORT_ID, TRY_CAST(nullif(v[12], '') AS VARCHAR) AS DEST, TRY_CAST(nullif(v[13], '') AS INTEGER) AS CRS_DEP_TIME, TRY_CAST(nullif(v[14], '') AS INTEGER) AS DEP_TIME, TRY_CAST(nullif(v[15], '') AS DOUBLE) AS TAXI_OUT, TRY_CAST(nullif(v[16], '') AS INTEGER) AS WHEELS_OFF, TRY_CAST(nullif(v[17], '') AS INTEGER) AS WHEELS_ON, TRY_CAST(nullif(v[18], '') AS DOUBLE) AS TAXI_IN, TRY_CAST(nullif(v[19], '') AS INTEGER) AS CRS_ARR_TIME, TRY_CAST(nullif(v[20], '') AS INTEGER) AS ARR_TIME, TRY_CAST(nullif(v[21], '') AS DOUBLE) AS DISTANCE,
    list_filter([CASE WHEN v[1] <> '' AND TRY_CAST(v[1] AS INTEGER) IS NULL THEN 'QUARTER' END, CASE WHEN v[2] <> '' AND TRY_CAST(v[2] AS INTEGER) IS NULL THEN 'MONTH' END, CASE WHEN v[3] <> '' AND TRY_CAST(v[3] AS INTEGER) IS NULL THEN 'DAY_OF_WEEK' END, CASE WHEN v[4] <> '' AND TRY_CAST(v[4] AS VARCHAR) IS NULL THEN 'FL_DATE' END, CASE WHEN v[5] <> '' AND TRY_CAST(v[5] AS INTEGER) IS NULL THEN 'AIRLINE_ID' END, CASE WHEN v[6] <> '' AND TRY_CAST(v[6] AS VARCHAR) IS NULL THEN 'CARRIER' END, CASE WHEN v[7] <> '' AND TRY_CAST(v[7] AS VARCHAR) IS NULL THEN 'TAIL_NUM' END, CASE WHEN v[8] <> '' AND TRY_CAST(v[8] AS INTEGER) IS NULL THEN 'FL_NUM' END, CASE WHEN v[9] <> '' AND TRY_CAST(v[9] AS INTEGER) IS NULL THEN 'ORIGIN_AIRPORT_ID' END, CASE WHEN v[10] <> '' AND TRY_CAST(v[10] AS VARCHAR) IS NULL THEN 'ORIGIN' END, CASE WHEN v[11] <> '' AND TRY_CAST(v[11] AS INTEGER) IS NULL THEN 'DEST_AIRPORT_ID' END, CASE WHEN v[12] <> '' AND TRY_CAST(v[12] AS VARCHAR) IS NULL THEN 'DEST' END, CASE WHEN v[13] <> '' AND TRY_CAST(v[13] AS INTEGER) IS NULL THEN 'CRS_DEP_TIME' END, CASE WHEN v[14] <> '' AND TRY_CAST(v[14] AS INTEGER) IS NULL THEN 'DEP_TIME' END, CASE WHEN v[15] <> '' AND TRY_CAST(v[15] AS DOUBLE) IS NULL THEN 'TAXI_OUT' END, CASE WHEN v[16] <> '' AND TRY_CAST(v[16] AS INTEGER) IS NULL THEN 'WHEELS_OFF' END, CASE WHEN v[17] <> '' AND TRY_CAST(v[17] AS INTEGER) IS NULL THEN 'WHEELS_ON' END, CASE WHEN v[18] <> '' AND TRY_CAST(v[18] AS DOUBLE) IS NULL THEN 'TAXI_IN' END, CASE WHEN v[19] <> '' AND TRY_CAST(v[19] AS INTEGER) IS NULL THEN 'CRS_ARR_TIME' END, CASE WHEN v[20] <> '' AND TRY_CAST(v[20] AS INTEGER) IS NULL THEN 'ARR_TIME' END, CASE WHEN v[21] <> '' AND TRY_CAST(v[21] AS DOUBLE) IS NULL THEN 'DISTANCE' END], lambda x: x IS NOT NULL) AS broken
  FROM classified WHERE status = 'bad' AND len(string_split(t, ',')) = 22 AND v[22] = ''
), fixed AS (
  SELECT *, CASE WHEN (((CASE WHEN WHEELS_OFF BETWEEN 0 AND 2400 AND WHEELS_OFF % 100 < 60 THEN WHEELS_OFF // 100 * 60 + WHEELS_OFF % 100 END) - (CASE WHEN TAXI_OUT >= 0 AND TAXI_OUT = floor(TAXI_OUT) THEN CAST(TAXI_OUT AS INTEGER) END) % 1440)) % 1440 = 0 THEN 2400 ELSE (((CASE WHEN WHEELS_OFF BETWEEN 0 AND 2400 AND WHEELS_OFF % 100 < 60 THEN WHEELS_OFF // 100 * 60 + WHEELS_OFF % 100 END) - (CASE WHEN TAXI_OUT >= 0 AND TAXI_OUT = floor(TAXI_OUT) THEN CAST(TAXI_OUT AS INTEGER) END) % 1440) + 1440) % 1440 // 60 * 100 + (((CASE WHEN WHEELS_OFF BETWEEN 0 AND 2400 AND WHEELS_OFF % 100 < 60 THEN WHEELS_OFF // 100 * 60 + WHEELS_OFF % 100 END) - (CASE WHEN TAXI_OUT >= 0 AND TAXI_OUT = floor(TAXI_OUT) THEN CAST(TAXI_OUT AS INTEGER) END) % 1440) + 1440) % 1440 % 60 END AS new_DEP_TIME, ((CASE WHEN WHEELS_OFF BETWEEN 0 AND 2400 AND WHEELS_OFF % 100 < 60 THEN WHEELS_OFF // 100 * 60 + WHEELS_OFF % 100 END) - (CASE WHEN DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60 THEN DEP_TIME // 100 * 60 + DEP_TIME % 100 END) + 2880) % 1440 AS new_TAXI_OUT, CASE WHEN (((CASE WHEN DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60 THEN DEP_TIME // 100 * 60 + DEP_TIME % 100 END) + (CASE WHEN TAXI_OUT >= 0 AND TAXI_OUT = floor(TAXI_OUT) THEN CAST(TAXI_OUT AS INTEGER) END)) % 1440) % 1440 = 0 THEN 2400 ELSE (((CASE WHEN DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60 THEN DEP_TIME // 100 * 60 + DEP_TIME % 100 END) + (CASE WHEN TAXI_OUT >= 0 AND TAXI_OUT = floor(TAXI_OUT) THEN CAST(TAXI_OUT AS INTEGER) END)) % 1440 + 1440) % 1440 // 60 * 100 + (((CASE WHEN DEP_TIME BETWEEN 0 AND 2400 AND DEP_TIME % 100 < 60 THEN DEP_TIME // 100 * 60 + DEP_TIME % 100 END) + (CASE WHEN TAXI_OUT >= 0 AND TAXI_OUT = floor(TAXI_OUT) THEN CAST(TAXI_OUT AS INTEGER) END)) % 1440 + 1440) % 1440 % 60 END AS new_WHEELS_OFF, CASE WHEN (((CASE WHEN ARR_TIME BETWEEN 0 AND 2400 AND ARR_TIME % 100 < 60 THEN ARR_TIME // 100 * 60 + ARR_TIME % 100 END) - (CASE WHEN TAXI_IN >= 0 AND TAXI_IN = floor(TAXI_IN) THEN CAST(TAXI_IN AS INTEGER) END) % 1440)) % 1440 = 0 THEN 2400 ELSE (((CASE WHEN ARR_TIME BETWEEN 0 AND 2400 AND ARR_TIME % 100 < 60 THEN ARR_TIME // 100 * 60 + ARR_TIME % 100 END) - (CASE WHEN TAXI_IN >= 0 AND TAXI_IN = floor(TAXI_IN) THEN CAST(TAXI_IN AS INTEGER) END) % 1440) + 1440) % 1440 // 60 * 100 + (((CASE WHEN ARR_TIME BETWEEN 0 AND 2400 AND ARR_TIME % 100 < 60 THEN ARR_TIME // 100 * 60 + ARR_TIME % 100 END) - (CASE WHEN TAXI_IN >= 0 AND TAXI_IN = floor(TAXI_IN) THEN CAST(TAXI_IN AS INTEGER) END) % 1440) + 1440) % 1440 % 60 END AS new_WHEELS_ON, ((CASE WHEN ARR_TIME BETWEEN 0 AND 2400 AND ARR_TIME % 100 < 60 THEN ARR_TIME // 100 * 60 + ARR_TIME % 100 END) - (CASE WHEN WHEELS_ON BETWEEN 0 AND 2400 AND WHEELS_ON % 100 < 60 THEN WHEELS_ON // 100 * 60 + WHEELS_ON % 100 END) + 2880) % 1440 AS new_TAXI_IN, CASE WHEN (((CASE WHEN WHEELS_ON BETWEEN 0 AND 2400 AND WHEELS_ON % 100 < 60 THEN WHEELS_ON // 100 * 60 + WHEELS_ON % 100 END) + (CASE WHEN TAXI_IN >= 0 AND TAXI_IN = floor(TAXI_IN) THEN CAST(TAXI_IN AS INTEGER) END)) % 1440) % 1440 = 0 THEN 2400 ELSE (((CASE WHEN WHEELS_ON BETWEEN 0 AND 2400 AND WHEELS_ON % 100 < 60 THEN WHEELS_ON // 100 * 60 + WHEELS_ON % 100 END) + (CASE WHEN TAXI_IN >= 0 AND TAXI_IN = floor(TAXI_IN) THEN CAST(TAXI_IN AS INTEGER) END)) % 1440 + 1440) % 1440 // 60 * 100 + (((CASE WHEN WHEELS_ON BETWEEN 0 AND 2400 AND WHEELS_ON % 100 < 60 THEN WHEELS_ON // 100 * 60 + WHEELS_ON % 100 END) + (CASE WHEN TAXI_IN >= 0 AND TAXI_IN = floor(TAXI_IN) THEN CAST(TAXI_IN AS INTEGER) END)) % 1440 + 1440) % 1440 % 60 END AS new_ARR_TIME
  FROM typed WHERE len(broken) = 1
)
SELECT file_name, line_no, broken[1] AS repaired, QUARTER, MONTH, DAY_OF_WEEK, FL_DATE, AIRLINE_ID, CARRIER, TAIL_NUM, FL_NUM, ORIGIN_AIRPORT_ID, ORIGIN, DEST_AIRPORT_ID, DEST, CRS_DEP_TIME, CAST(CASE WHEN broken[1] = 'DEP_TIME' THEN new_DEP_TIME ELSE DEP_TIME END AS INTEGER) AS DEP_TIME, CAST(CASE WHEN broken[1] = 'TAXI_OUT' THEN new_TAXI_OUT ELSE TAXI_OUT END AS DOUBLE) AS TAXI_OUT, CAST(CASE WHEN broken[1] = 'WHEELS_OFF' THEN new_WHEELS_OFF ELSE WHEELS_OFF END AS INTEGER) AS WHEELS_OFF, CAST(CASE WHEN broken[1] = 'WHEELS_ON' THEN new_WHEELS_ON ELSE WHEELS_ON END AS INTEGER) AS WHEELS_ON, CAST(CASE WHEN broken[1] = 'TAXI_IN' THEN new_TAXI_IN ELSE TAXI_IN END AS DOUBLE) AS TAXI_IN, CRS_ARR_TIME, CAST(CASE WHEN broken[1] = 'ARR_TIME' THEN new_ARR_TIME ELSE ARR_TIME END AS INTEGER) AS ARR_TIME, DISTANCE
FROM fixed WHERE CASE broken[1] WHEN 'DEP_TIME' THEN new_DEP_TIME WHEN 'TAXI_OUT' THEN new_TAXI_OUT WHEN 'WHEELS_OFF' THEN new_WHEELS_OFF WHEN 'WHEELS_ON' THEN new_WHEELS_ON WHEN 'TAXI_IN' THEN new_TAXI_IN WHEN 'ARR_TIME' THEN new_ARR_TIME END IS NOT NULL
