-- Each user with each deal of the contacts they messaged with in the report month.
-- uses: current_messages, current_deals
SELECT user_id, d.*
FROM (SELECT DISTINCT user_id, contact_id FROM current_messages
      WHERE user_id IS NOT NULL AND NOT is_log AND sent_local BETWEEN '2026-07-01' AND '2026-07-31')
JOIN current_deals d USING (contact_id)
