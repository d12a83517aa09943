-- Deliveries only add rows, so a partition's contents differ exactly if its size does.
SELECT year, month, day, count(*) FILTER (log = 'data') AS rows_before, count(*) AS rows_after,
    rows_before <> rows_after AS rewritten
FROM all_facts
WHERE log IN ('data', 'delta') AND catalog = 'data'
GROUP BY year, month, day
