-- uses: credited_enrolments, load_contacts
SELECT contact_id, email, owner_name, office, pipeline_name, stage_name,
       coalesce(latest_source, first_source) AS touch_source, updated_utc AS moved_date
FROM credited_enrolments LEFT JOIN load_contacts USING (contact_id)
