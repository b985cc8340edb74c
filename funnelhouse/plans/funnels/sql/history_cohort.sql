-- uses: current_deals, load_stage_events, current_appointments, last_submissions
WITH cohort AS (
    SELECT DISTINCT d.contact_id AS person
    FROM current_deals d LEFT JOIN last_submissions USING (contact_id)
    WHERE person IS NOT NULL AND pipeline_name IN ('L2C-Education', 'L2C-Skills')
      AND (created_local BETWEEN '2026-07-01' AND '2026-07-31'
           OR sent_local BETWEEN '2026-07-01' AND '2026-07-31')
), seen AS (
    SELECT contact_id, lower(stage_name) AS stage FROM current_deals
    UNION SELECT contact_id, lower(unnest([old_stage, new_stage])) FROM load_stage_events
), bookings AS (
    FROM current_appointments WHERE is_valid AND booked_local BETWEEN '2026-07-01' AND '2026-07-31'
), facts AS (
    SELECT person AS contact_id,
           EXISTS (FROM seen WHERE seen.contact_id = person AND stage IN (
                       'pre sales', 'pre sales (1)', 'pre sales (2)', 'non responders',
                       'follow up 1', 'follow up 2'))
               AND EXISTS (FROM current_deals d WHERE d.contact_id = person
                           AND coalesce(lower(status), 'open') = 'open') AS presales_open,
           EXISTS (FROM bookings b WHERE b.contact_id = person) AS booked,
           EXISTS (FROM bookings b WHERE b.contact_id = person AND outcome = 'show') AS showed,
           EXISTS (FROM seen WHERE seen.contact_id = person
                   AND stage IN ('coe received', 'initial received'))
               OR EXISTS (FROM current_deals d WHERE d.contact_id = person AND lower(status) = 'won'
                          AND pipeline_name IN ('L2C-Education', 'CLT-Admission')) AS paying
    FROM cohort
)
SELECT contact_id, presales_open, booked, showed, showed AND paying AS converted FROM facts
