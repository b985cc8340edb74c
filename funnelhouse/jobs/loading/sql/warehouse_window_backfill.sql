-- uses: current_contacts, current_deals, current_appointments, current_ad_leads
WITH dated AS (
    SELECT 'crm_contacts' AS feed, id, seq, added_utc AS day FROM current_contacts
    UNION ALL
    SELECT 'crm_opportunities', id, seq, unnest([created_utc, updated_utc]) FROM current_deals
    UNION ALL
    SELECT 'crm_appointments', id, seq, held_local FROM current_appointments
    UNION ALL
    SELECT 'ad_leads', id, seq, (created_time AT TIME ZONE 'UTC')::DATE FROM current_ad_leads
    UNION ALL
    SELECT 'crm_submissions', id, max(seq), (arg_max_null(created_at, seq) AT TIME ZONE 'UTC')::DATE
    FROM crm_submissions GROUP BY id
    UNION ALL
    SELECT 'crm_payments', if(id <> '', id, alt_id), max(seq),
           (arg_max_null(created_at, seq) AT TIME ZONE 'UTC')::DATE
    FROM crm_payments GROUP BY 2
)
SELECT DISTINCT feed, id AS record_id, seq
FROM dated
WHERE id IS NOT NULL AND day BETWEEN '2026-07-01' AND '2026-07-31'
