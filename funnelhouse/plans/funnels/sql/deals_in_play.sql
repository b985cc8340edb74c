-- Deals created in the report month, or whose contact sent its latest submission in it.
-- uses: current_deals, last_submissions
SELECT d.*
FROM current_deals d LEFT JOIN last_submissions USING (contact_id)
WHERE stage_order IS NOT NULL AND d.contact_id IS NOT NULL
  AND (created_local BETWEEN '2026-07-01' AND '2026-07-31'
       OR sent_local BETWEEN '2026-07-01' AND '2026-07-31')
