SELECT TAIL_NUM, NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS TAIL_NUM_CLEAN, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE TAIL_NUM IS NOT NULL GROUP BY TAIL_NUM
