-- uses: periods=previous_month, period_attribution
WITH activity AS (
    SELECT contact_id, 1 AS n, 'new form' AS kind FROM current_submissions
    WHERE shows_interest AND sent_local >= '2026-07-01'
    UNION SELECT contact_id, 2, 'contact updated' FROM current_contacts
    WHERE date_updated >= TIMESTAMPTZ '2026-07-01 00:00:00+10'
    UNION SELECT contact_id, 3, 'deal updated' FROM current_deals
    WHERE updated_local >= '2026-07-01'
    UNION SELECT contact_id, 4, 'new appointment' FROM current_appointments
    WHERE is_valid AND booked_local >= '2026-07-01'
)
SELECT contact_id, email, lead_date, lead_source,
       string_agg(kind, ', ' ORDER BY n) AS later_activity
FROM period_attribution JOIN activity USING (contact_id)
WHERE is_fresh
GROUP BY ALL
