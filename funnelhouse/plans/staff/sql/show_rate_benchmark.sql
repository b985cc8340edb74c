-- uses: current_appointments
WITH meetings AS (
    FROM current_appointments
    WHERE is_tracked AND consultant_id IS NOT NULL AND isodow(held_utc) <= 5
      AND held_utc BETWEEN '2026-05-07' AND '2026-08-04'
    QUALIFY count(*) OVER (PARTITION BY calendar_id) >= 3
), rates AS (
    SELECT consultant_id, count(*) AS appointments, count(*) FILTER (outcome = 'show') AS shows,
           shows / appointments AS show_rate
    FROM meetings GROUP BY consultant_id
)
SELECT *, quantile_cont(show_rate, 0.75) OVER () AS benchmark FROM rates
