-- uses: deal_origins, current_appointments
WITH cohort AS (
    SELECT contact_id FROM load_stage_events
    WHERE new_stage = 'New Lead' AND pipeline_name IN ('L2C-Education', 'L2C-Visa')
      AND (changed_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE
          BETWEEN '2026-07-01' AND '2026-07-31'
    UNION
    SELECT contact_id FROM deal_origins
    WHERE origin_stage = 'New Lead' AND origin_pipeline IN ('L2C-Education', 'L2C-Visa')
), facts AS (
    SELECT contact_id, 'stage ' || stage_name AS fact FROM current_deals
    UNION SELECT contact_id, 'stage ' || new_stage FROM load_stage_events
    UNION SELECT contact_id, outcome FROM current_appointments
    UNION SELECT contact_id, 'member' FROM cohort
), outcomes(outcome, fact) AS (
    VALUES ('new_leads', 'member'), ('link_shared', 'stage Booking Link Shared'),
           ('visa_booked', 'stage Visa Appointment Booked'), ('booked', 'stage Appointment Booked'),
           ('booked', 'stage Post Consultation'), ('showed', 'show'), ('no_show', 'noshow')
)
SELECT outcome, count(DISTINCT contact_id) AS contacts,
       coalesce(contacts / nullif((SELECT count(contact_id) FROM cohort), 0), 0) AS share
FROM outcomes LEFT JOIN (FROM facts JOIN cohort USING (contact_id)) USING (fact)
GROUP BY outcome
