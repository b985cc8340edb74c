-- Contacts added, or last heard from by form, in the report month.
-- uses: current_contacts, last_submissions
SELECT c.*, coalesce(added_local BETWEEN '2026-07-01' AND '2026-07-31', false) AS is_created,
       NOT is_created AND coalesce(added_local < '2026-07-01', true) AS is_revived,
       CASE WHEN is_created THEN added_local ELSE sent_local END AS lead_date
FROM current_contacts c
LEFT JOIN last_submissions s USING (contact_id)
WHERE is_created OR sent_local BETWEEN '2026-07-01' AND '2026-07-31'
