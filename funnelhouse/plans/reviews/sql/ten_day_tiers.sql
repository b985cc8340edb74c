SELECT since AS tag, since::DATE AS since, until::DATE AS until
FROM (VALUES ('2026-06-01', '2026-06-10'), ('2026-06-11', '2026-06-20'),
    ('2026-06-21', '2026-06-30'),
             ('2026-07-01', '2026-07-10'), ('2026-07-11', '2026-07-20'),
             ('2026-07-21', '2026-07-31'))
    AS tiers(since, until)
