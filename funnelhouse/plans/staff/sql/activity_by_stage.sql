-- uses: staged_activity
SELECT user_id, stage_label, count(DISTINCT contact_id) AS contacts
FROM staged_activity GROUP BY ALL
