-- uses: current_deals
SELECT opportunity_id, seq, contact_id, stage_id, status,
       coalesce(monetary_value, 0) AS monetary_value, updated_at,
       coalesce(len(list_distinct([f FOR f IN followers IF f <> ''])), 0) AS followers
FROM current_deals
