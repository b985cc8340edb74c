-- The seven days up to each day of the closed months.
SELECT day::DATE::VARCHAR AS tag, day::DATE - 6 AS since, day::DATE AS until
FROM generate_series(DATE '2025-10-01', DATE '2026-07-31', INTERVAL 1 DAY) days(day)
