-- uses: current_appointments
SELECT booked_utc AS booked_date, count(*) AS bookings, count(*) FILTER (outcome = 'show') AS shows
FROM current_appointments
WHERE is_tracked AND booked_utc BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY ALL
