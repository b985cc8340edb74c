-- uses: current_messages, load_stage_events
SELECT id AS message_id, conversation_id, contact_id, user_id, type AS message_type, direction,
       date_added, id IN (SELECT event_id FROM load_stage_events) AS is_stage_event
FROM current_messages
