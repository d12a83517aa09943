WITH delivered AS (SELECT * EXCLUDE (log, catalog) FROM all_facts WHERE log = 'delta' AND catalog = 'data')
SELECT * FROM fact
UNION ALL
SELECT d.* FROM delivered d ANTI JOIN fact f ON d IS NOT DISTINCT FROM f
