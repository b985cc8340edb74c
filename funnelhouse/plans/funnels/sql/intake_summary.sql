-- uses: deals_in_play, current_contacts
WITH linked AS (
    SELECT DISTINCT contact_id FROM deals_in_play
    WHERE pipeline_name = 'L2C-Education' AND stage_order >= 4
), visa AS (
    SELECT contact_id FROM deals_in_play WHERE pipeline_name = 'L2C-Visa' AND stage_order >= 1
), waiting AS (
    FROM deals_in_play WHERE stage_name = 'Post Consultation'
)
SELECT (SELECT count(*) FROM current_contacts
        WHERE added_local BETWEEN '2026-07-01' AND '2026-07-31' AND NOT is_robot)
            AS contacts_created,
       count(*) AS opps_created,
       count(*) FILTER (coalesce(lower(status), 'open') = 'open') AS open_opps,
       count(*) FILTER (lower(status) = 'won') AS won_opps,
       count(*) FILTER (lower(status) = 'lost') AS lost_opps,
       count(*) FILTER (lower(status) = 'abandoned') AS abandoned_opps,
       (SELECT count(*) FROM linked) AS link_shared,
       (SELECT count(*) FROM (FROM linked INTERSECT FROM visa)) AS link_and_visa,
       (SELECT count(DISTINCT contact_id) FROM waiting) AS post_consultation,
       (SELECT avg(DATE '2026-08-05' - updated_local) FROM waiting) AS mean_wait_days
FROM current_deals
WHERE created_local BETWEEN '2026-07-01' AND '2026-07-31'
