-- The report month's valid weekday appointments that have a status.
-- uses: current_appointments, load_appointments
SELECT a.*, amount_paid
FROM current_appointments a JOIN load_appointments ON appointment_id = id
WHERE is_tracked AND held_utc BETWEEN '2026-07-01' AND '2026-07-31' AND isodow(held_utc) <= 5
