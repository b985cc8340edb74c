SELECT month::VARCHAR AS tag, month::DATE AS since, last_day(month) AS until
FROM generate_series(DATE '2025-10-01', DATE '2026-07-01', INTERVAL 1 MONTH) AS months(month)
