-- uses: current_appointments
SELECT * FROM current_appointments
WHERE is_tracked
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY start_time DESC NULLS LAST, id DESC) = 1
