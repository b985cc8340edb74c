-- uses: current_appointments
SELECT date_trunc('week', booked_local)::DATE AS week_start, consultant_id,
       count(*) FILTER (calendar_name ILIKE '%online%') AS online, count(*) - online AS onsite,
       count(*) AS total
FROM current_appointments
WHERE date_added IS NOT NULL AND consultant_id IS NOT NULL
  AND coalesce(state, '') NOT IN ('cancelled', 'invalid')
GROUP BY week_start, consultant_id
