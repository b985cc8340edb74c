-- uses: deal_origins
WITH team AS (
    SELECT DISTINCT unnest(member_ids) AS user_id FROM crm_catalog WHERE kind = 'team'
), deals AS (
    FROM deal_origins WHERE origin_pipeline IN ('L2C-Education', 'L2C-Visa')
), direct AS (
    SELECT id, stage_name, user_id
    FROM deals JOIN team ON user_id = assigned_to OR list_contains(followers, user_id)
), credits AS (
    FROM direct
    UNION
    SELECT d.id, d.stage_name, user_id
    FROM deals d JOIN current_deals other USING (contact_id)
    JOIN team ON list_contains(other.followers, user_id)
    WHERE d.id NOT IN (SELECT id FROM direct)
)
SELECT user_id, count(id) AS total_opps, count(*) FILTER (stage_name = 'New Lead') AS new_lead,
       count(*) FILTER (stage_name = 'In Communication') AS in_communication,
       count(*) FILTER (stage_name = 'Cold Leads') AS cold_leads,
       count(*) FILTER (stage_name = 'Booking Link Shared') AS booking_link_shared,
       count(*) FILTER (stage_name IN ('Appointment Booked', 'Visa Appointment Booked'))
           AS appointment_booked,
       count(*) FILTER (stage_name = 'Post Consultation') AS post_consultation,
       count(*) FILTER (stage_name = 'No Show') AS no_show,
       total_opps - new_lead - in_communication - cold_leads - booking_link_shared
           - appointment_booked - post_consultation - no_show AS later_stage
FROM team LEFT JOIN credits USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
