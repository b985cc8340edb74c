-- uses: current_deals, current_contacts, current_appointments, last_submissions
WITH education AS (FROM current_deals WHERE pipeline_name = 'L2C-Education'),
visa AS (FROM current_deals WHERE pipeline_name = 'L2C-Visa'),
meetings AS (FROM current_appointments WHERE is_tracked),
cohort AS (
    SELECT DISTINCT contact_id
    FROM education JOIN current_contacts USING (contact_id)
    LEFT JOIN last_submissions USING (contact_id)
    WHERE created_utc BETWEEN '2026-07-01' AND '2026-07-31'
       OR sent_local BETWEEN '2026-07-01' AND '2026-07-31'
), linked AS (
    FROM cohort INTERSECT SELECT contact_id FROM education WHERE stage_order >= 4
        AND stage_order <> 12
), attended AS (
    SELECT contact_id FROM meetings WHERE outcome = 'show'
)
SELECT 1 AS step, contact_id FROM cohort
UNION ALL SELECT 2, contact_id FROM linked
UNION ALL SELECT 3, contact_id FROM linked
WHERE contact_id IN (SELECT contact_id FROM meetings
                     UNION SELECT contact_id FROM visa WHERE stage_order >= 1)
UNION ALL SELECT 4, contact_id FROM linked
WHERE contact_id IN (FROM attended UNION SELECT contact_id FROM visa WHERE stage_order >= 2)
UNION ALL SELECT 5, contact_id FROM linked
WHERE contact_id IN (FROM attended INTERSECT SELECT contact_id FROM current_deals
                     WHERE pipeline_name IN ('CLT-Admission', 'L2C-Visa'))
UNION ALL SELECT 6, contact_id FROM cohort
WHERE contact_id IN (SELECT contact_id FROM current_deals WHERE is_enrolled)
