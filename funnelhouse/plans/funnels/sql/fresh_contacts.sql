-- uses: current_submissions, current_deals
SELECT contact_id FROM current_submissions
WHERE contact_id IS NOT NULL AND sent_local BETWEEN '2026-07-01' AND '2026-07-31'
UNION
SELECT contact_id FROM current_deals
WHERE contact_id IS NOT NULL AND pipeline_name = 'L2C-Education' AND stage_name = 'New Lead'
