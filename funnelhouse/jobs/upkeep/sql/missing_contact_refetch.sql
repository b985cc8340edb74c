-- uses: current_contacts, current_deals, current_appointments, current_submissions, load_payments
-- uses: load_conversations
WITH threads AS (
    SELECT contact_id, (last_message_at AT TIME ZONE 'UTC')::DATE AS day FROM load_conversations
), used AS (
    SELECT contact_id, greatest(created_utc, updated_utc) AS day FROM current_deals
    UNION ALL SELECT contact_id, booked_utc FROM current_appointments
    UNION ALL SELECT contact_id, sent_utc FROM current_submissions
    UNION ALL SELECT contact_id, (created_at AT TIME ZONE 'UTC')::DATE FROM load_payments
    UNION ALL SELECT * FROM threads
)
SELECT 'missing_contact' AS reason, contact_id, count(*) AS uses
FROM used ANTI JOIN current_contacts USING (contact_id)
WHERE contact_id <> '' AND day >= '2026-07-06'
GROUP BY contact_id
UNION ALL
SELECT 'stage_harvest', contact_id, count(*)
FROM current_deals ANTI JOIN (FROM threads WHERE day >= '2026-08-03') USING (contact_id)
WHERE contact_id <> '' AND pipeline_name IN ('L2C-Education', 'CLT-Admission', 'CLT-Visa')
  AND (created_utc >= '2026-08-03' OR updated_utc >= '2026-08-03')
GROUP BY contact_id
