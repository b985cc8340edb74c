-- uses: deals_in_play, load_stages
WITH gates(level, pipeline_name, stage_name) AS (
    VALUES (2, 'L2C-Education', 'Qualifier'), (3, 'L2C-Education', 'Pre Sales (1)'),
           (4, 'L2C-Education', 'Appointment Booked'), (4, 'L2C-Visa', 'Visa Appointment Booked'),
           (5, 'CLT-Admission', 'COE Payment Received'), (5, 'CLT-Visa', 'Payment Received'),
           (6, 'L2C-Education', 'COE Received'), (6, 'CLT-Admission', 'COE Received'),
           (6, 'CLT-Visa', 'Application Submitted')
), highest AS (
    SELECT contact_id, max(if(lower(status) = 'won', 6, coalesce(level, 1))) AS top
    FROM deals_in_play d
    LEFT JOIN (FROM gates JOIN load_stages USING (pipeline_name, stage_name)) g
      ON g.pipeline_id = d.pipeline_id AND g.stage_order <= d.stage_order
    GROUP BY contact_id
)
SELECT level::INT AS level, count(*) FILTER (top = level) AS contacts, count(top) AS at_or_past
FROM generate_series(1, 6) AS levels(level) LEFT JOIN highest ON top >= level
GROUP BY level
