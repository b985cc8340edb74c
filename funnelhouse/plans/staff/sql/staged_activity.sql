-- uses: outreach, current_deals, stage_timeline
WITH origins AS (
    SELECT contact_id, first(pipeline_name ORDER BY created_at NULLS LAST, id) AS origin_pipeline
    FROM current_deals WHERE pipeline_name IN ('L2C-Education', 'L2C-Skills') GROUP BY contact_id
), prefixes(n, prefix, label) AS (
    VALUES (1, 'New Lead', NULL), (2, 'Follow up 1', NULL), (3, 'Follow up 2', NULL),
           (4, 'Pre Sales (2)', NULL), (5, 'Non Responders', 'Pre Sales (2)'),
           (6, 'Pre Sales', 'Pre Sales (1)'), (7, 'Booking Link', 'Booking Link Shared'),
           (8, 'Appointment Booked', NULL), (9, 'Post Consultation', NULL), (10, 'No Show', NULL)
)
SELECT user_id, o.contact_id, day, origin_pipeline,
       coalesce((SELECT arg_min(coalesce(label, prefix), n) FROM prefixes
                 WHERE starts_with(lower(stage), lower(prefix))), 'Later Stage') AS stage_label
FROM outreach o
JOIN origins USING (contact_id)
ASOF LEFT JOIN stage_timeline t ON t.contact_id = o.contact_id AND obs_date <= day
WHERE day BETWEEN '2026-07-01' AND '2026-07-31'
