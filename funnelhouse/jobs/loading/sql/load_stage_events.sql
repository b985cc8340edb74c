-- uses: current_messages
SELECT id AS event_id, activity.data.id AS opportunity_id, contact_id,
       activity.data.pipeline AS pipeline_name, activity.data.stage.old_stage_name AS old_stage,
       activity.data.stage.new_stage_name AS new_stage, date_added AS changed_at
FROM current_messages
WHERE opportunity_id IS NOT NULL AND new_stage <> ''
