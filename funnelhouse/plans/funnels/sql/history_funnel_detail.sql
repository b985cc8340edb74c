-- uses: history_cohort, current_contacts, active_deals, last_valid_meetings
SELECT contact_id, contact_name, email, phone, presales_open, booked, showed, converted,
       pipeline_name, stage_name, status,
       (last_stage_change_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS stage_date,
       calendar_name
FROM history_cohort
LEFT JOIN current_contacts USING (contact_id)
LEFT JOIN active_deals USING (contact_id)
LEFT JOIN last_valid_meetings USING (contact_id)
