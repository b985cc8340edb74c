-- uses: current_contacts, stored_sources, labelled_forms, current_appointments, current_deals
WITH evidence AS (
    SELECT contact_id, stored_value,
           stored_value IS NULL OR stored_value IN (FROM generic_labels) AS is_weak,
           (SELECT latest_source FROM labelled_forms f WHERE f.contact_id = c.contact_id
            ORDER BY submitted_at DESC NULLS LAST, submission_id DESC LIMIT 1) AS by_form,
           (SELECT form_name FROM current_submissions s
            WHERE s.contact_id = c.contact_id AND kind = 'survey'
            ORDER BY submitted_at DESC NULLS LAST, submission_id DESC LIMIT 1) AS by_survey,
           (SELECT calendar_name FROM current_appointments a WHERE a.contact_id = c.contact_id
            ORDER BY start_time DESC NULLS LAST, a.id DESC LIMIT 1) AS by_calendar
    FROM current_contacts c LEFT JOIN stored_sources USING (contact_id)
), chosen AS (
    SELECT *, CASE WHEN by_form NOT IN (FROM generic_labels) THEN 'form'
                   WHEN is_weak AND by_survey <> '' THEN 'survey'
                   WHEN is_weak AND by_calendar <> '' THEN 'appointment' END AS basis
    FROM evidence
)
SELECT contact_id, stored_value,
       CASE basis WHEN 'form' THEN by_form WHEN 'survey' THEN by_survey ELSE by_calendar END
           AS new_value,
       basis,
       CASE WHEN stored_value IS NULL THEN 'new' WHEN is_weak THEN 'overwrite_generic'
            ELSE 'overwrite_real' END AS action,
       (SELECT count(*) FROM current_deals d WHERE d.contact_id = chosen.contact_id)
           AS opportunities
FROM chosen
WHERE basis IS NOT NULL AND new_value IS DISTINCT FROM stored_value
