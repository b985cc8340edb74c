-- uses: load_contacts, current_submissions, best_conversations, current_deals, current_appointments
-- uses: succeeded_payments
WITH forms AS (
    SELECT * FROM current_submissions WHERE shows_interest
    QUALIFY row_number() OVER (
        PARTITION BY contact_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
), deals AS (
    SELECT * FROM current_deals
    WHERE stage_order IS NOT NULL AND pipeline_name IS DISTINCT FROM 'Query Management'
    QUALIFY row_number() OVER (
        PARTITION BY contact_id ORDER BY updated_at DESC NULLS LAST, id DESC) = 1
)
SELECT contact_id, submission_id, submitted_at, event_source AS form_source,
       forms.campaign AS form_campaign,
       coalesce(nullif(forms.campaign, ''), url_campaign, attribution_campaign) AS campaign,
       channel, pipeline_name, stage_name, status,
       (SELECT count(*) FROM current_deals x WHERE x.contact_id = c.contact_id) AS n_opps,
       EXISTS (FROM succeeded_payments x WHERE x.contact_id = c.contact_id) AS has_paid,
       EXISTS (FROM current_appointments x WHERE x.contact_id = c.contact_id AND is_valid)
           AS has_appointment,
       EXISTS (FROM current_appointments x WHERE x.contact_id = c.contact_id AND is_valid
               AND regexp_matches(lower(title), 'walk[- ]in')) AS walked_in
FROM load_contacts c
LEFT JOIN forms USING (contact_id)
LEFT JOIN best_conversations USING (contact_id)
LEFT JOIN deals USING (contact_id)
