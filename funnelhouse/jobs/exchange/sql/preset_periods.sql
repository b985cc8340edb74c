WITH presets(preset, since, until) AS (
    VALUES ('month_to_date', DATE '2026-08-01', DATE '2026-08-05'),
           ('last_30_days', DATE '2026-07-07', DATE '2026-08-05'),
           ('last_7_days', DATE '2026-07-30', DATE '2026-08-05'),
           ('custom', DATE '2026-07-01', DATE '2026-07-31')
)
SELECT preset || '/current' AS tag, since, until FROM presets
UNION ALL
SELECT preset || '/prior', since - (until - since + 1)::INT, since - 1 FROM presets
