-- The true values of the series that the daily forecast continues; missing days are 0.
-- uses: current_contacts, current_appointments
WITH segments AS (
    SELECT contact_id, added_local, unnest([source_class, 'all']) AS segment FROM current_contacts
)
SELECT segment, 'leads' AS metric, added_local AS day, count(*) AS value FROM segments GROUP BY ALL
UNION ALL
SELECT segment, 'bookings', booked_local, count(*)
FROM segments JOIN current_appointments USING (contact_id) WHERE is_valid GROUP BY ALL
