SELECT 'current' AS tag, DATE '2026-03-02' AS since, DATE '2026-08-02' AS until
