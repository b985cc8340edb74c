-- uses: current_appointments
SELECT consultant_id, count(*) AS appointments, count(*) FILTER (outcome = 'show') AS shows,
       shows / appointments AS show_rate
FROM current_appointments
WHERE is_tracked AND consultant_id IS NOT NULL AND held_utc BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY consultant_id
