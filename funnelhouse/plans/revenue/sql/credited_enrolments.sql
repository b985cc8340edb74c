-- Each contact's last enrolment deal updated in the report month, with its owner and office.
-- uses: current_deals, user_names, roster
SELECT d.*, coalesce(user_id, '(unassigned)') AS owner_id,
       coalesce(user_name, '(unassigned)') AS owner_name,
       if(user_id IS NULL, 'Unassigned', coalesce(r.office, 'Sydney')) AS office
FROM current_deals d
LEFT JOIN user_names ON user_id = assigned_to
LEFT JOIN roster r ON member_id = assigned_to
WHERE contact_id IS NOT NULL AND updated_utc BETWEEN '2026-07-01' AND '2026-07-31'
  AND (is_enrolled OR pipeline_name = 'L2C-Education' AND stage_name = 'Initial Received'
       OR pipeline_name = 'CLT-Admission' AND stage_name = 'Requested for COE')
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY updated_at DESC, id DESC) = 1
