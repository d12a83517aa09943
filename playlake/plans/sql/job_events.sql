SELECT * EXCLUDE (log, catalog) FROM all_facts WHERE log = 'files' AND catalog = 'files'
