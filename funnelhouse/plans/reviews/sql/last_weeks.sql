SELECT n AS tag, DATE '2026-08-03' - 7 * n::INT AS since, since + 6 AS until
FROM generate_series(1, 11) weeks(n)
