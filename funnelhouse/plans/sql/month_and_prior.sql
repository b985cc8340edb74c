SELECT 'current' AS tag, DATE '2026-07-01' AS since, DATE '2026-07-31' AS until
UNION ALL
SELECT 'prior', DATE '2026-05-31', DATE '2026-06-30'
