SELECT unnest(['partitioned', 'flat']) AS layout, year, month, day, count(*) AS row_count
FROM all_facts
WHERE log = 'delta' AND catalog = 'data'
GROUP BY year, month, day
