SELECT src_file, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE month(CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(FL_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(FL_DATE, '%m/%d/%Y') AS DATE) END) < CAST(NULLIF(regexp_extract(src_file, '^[0-9]{4}-([0-9]{2})-', 1), '') AS INTEGER)) AS BIGINT) AS late_rows,
       CAST(min(loaded_at) AS TIMESTAMP) AS first_loaded, CAST(max(loaded_at) AS TIMESTAMP) AS last_loaded
FROM flights GROUP BY src_file
