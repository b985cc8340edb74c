-- uses: current_contacts, current_submissions, current_appointments
WITH movers AS (
    SELECT contact_id,
           max(sent_local) FILTER (sent_local BETWEEN '2026-06-01' AND '2026-06-30') AS from_date,
           max(sent_local) AS to_date
    FROM current_submissions JOIN current_contacts USING (contact_id)
    WHERE shows_interest AND added_local < '2026-07-01'
    GROUP BY contact_id
    HAVING from_date IS NOT NULL AND to_date BETWEEN '2026-07-01' AND '2026-07-31'
)
SELECT 'lead_moved' AS drift, contact_id AS record_id, contact_id, from_date, to_date FROM movers
UNION ALL
SELECT 'booking_moved', id, contact_id, booked_local, held_local
FROM current_appointments SEMI JOIN movers USING (contact_id) WHERE is_valid
UNION ALL
SELECT 'meeting_next_month', id, contact_id, booked_local, held_local
FROM current_appointments SEMI JOIN current_contacts USING (contact_id)
WHERE is_valid AND booked_local BETWEEN '2026-06-01' AND '2026-06-30'
  AND held_local BETWEEN '2026-07-01' AND '2026-07-31'
