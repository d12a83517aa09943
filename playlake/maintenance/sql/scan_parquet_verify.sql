SELECT year, month, day, count(*) AS expected_rows, count(*) FILTER (log = 'data') AS stored_rows,
    CASE WHEN expected_rows = stored_rows THEN 'ok' WHEN stored_rows = 0 THEN 'missing' ELSE 'differs' END AS verdict
FROM all_facts
WHERE log <> 'files' AND catalog = 'data'
GROUP BY year, month, day
