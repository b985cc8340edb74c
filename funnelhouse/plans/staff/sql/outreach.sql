-- uses: current_messages
SELECT DISTINCT user_id, contact_id, sent_local AS day
FROM current_messages
WHERE user_id IS NOT NULL AND contact_id IS NOT NULL AND day IS NOT NULL
  AND NOT is_log AND NOT is_inbound
