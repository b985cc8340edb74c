SELECT 'current' AS tag, DATE '2026-06-01' AS since, DATE '2026-06-30' AS until
