-- The conversions of each row of `periods`.
-- uses: current_deals, current_contacts
WITH converted AS (
    SELECT *, lower(status) = 'won' AS won,
           stage_name IN ('COE Received', 'Initial Received') AS enrolling,
           stage_name IN ('Application Submitted', 'Acknowledgment Sent') AS applying,
           CASE WHEN pipeline_name IN ('L2C-Education', 'CLT-Admission') AND (enrolling OR won)
                    THEN 'COE'
                WHEN pipeline_name = 'CLT-Visa' AND (applying OR won) THEN 'POC' END AS conv_type,
           (coalesce(if(enrolling OR applying, last_stage_change_at, NULL),
                     if(won, last_status_change_at, NULL), updated_at)
                AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS changed_date
    FROM current_deals SEMI JOIN current_contacts USING (contact_id)
    WHERE stage_order IS NOT NULL
)
SELECT tag, contact_id, conv_type, changed_date, opportunity_id, pipeline_name, stage_name, status
FROM converted JOIN periods ON changed_date BETWEEN since AND until
WHERE conv_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tag, contact_id, conv_type ORDER BY changed_date DESC, id DESC) = 1
