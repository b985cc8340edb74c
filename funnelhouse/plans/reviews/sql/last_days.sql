SELECT n AS tag, DATE '2026-08-05' - n::INT AS since, since AS until
FROM generate_series(1, 29) days(n)
