-- uses: labelled_forms, current_deals
WITH latest AS (
    SELECT contact_id, latest_source FROM labelled_forms
    WHERE sent_utc BETWEEN '2026-07-01' AND '2026-07-31'
    QUALIFY row_number() OVER (
        PARTITION BY contact_id ORDER BY submitted_at DESC, submission_id DESC) = 1
        AND latest_source <> ''
)
SELECT 'contact' AS target, contact_id AS target_id, contact_id, latest_source FROM latest
UNION ALL
SELECT 'opportunity', id, contact_id, latest_source
FROM latest JOIN current_deals USING (contact_id)
