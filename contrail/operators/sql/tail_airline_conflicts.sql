SELECT NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') AS TAIL_NUM, CAST(count(DISTINCT AIRLINE_ID) AS BIGINT) AS airlines, CAST(count(*) AS BIGINT) AS rows
FROM flights WHERE NULLIF(upper(regexp_replace(TAIL_NUM, '^\s+|\s+$', '', 'g')), '') IS NOT NULL GROUP BY 1 HAVING count(DISTINCT AIRLINE_ID) >= 2
