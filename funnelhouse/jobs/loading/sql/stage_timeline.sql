-- uses: load_stage_events, current_deals
WITH first_moves AS (
    SELECT opportunity_id, old_stage FROM load_stage_events
    WHERE changed_at IS NOT NULL AND old_stage IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY changed_at, event_id) = 1
), observations AS (
    SELECT contact_id, changed_at AS seen_at, new_stage AS stage, 1 AS priority, event_id AS id
    FROM load_stage_events
    UNION ALL
    SELECT contact_id, created_at, old_stage, 0, id
    FROM current_deals JOIN first_moves USING (opportunity_id)
    UNION ALL
    SELECT contact_id, created_at, stage_name, 0, id
    FROM current_deals ANTI JOIN load_stage_events USING (opportunity_id)
)
SELECT contact_id, (seen_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS obs_date, stage
FROM observations
WHERE contact_id IS NOT NULL AND seen_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contact_id, obs_date
    ORDER BY stage IS NULL, seen_at DESC, priority DESC, id DESC) = 1
