-- uses: fresh_contacts, current_appointments
WITH steps AS (
    SELECT count(DISTINCT contact_id) AS leads,
           count(DISTINCT contact_id) FILTER (id IS NOT NULL) AS in_education,
           count(DISTINCT contact_id) FILTER (stage_order >= 4 AND stage_order <> 12)
               AS link_shared,
           count(DISTINCT contact_id) FILTER (stage_order >= 5 AND stage_order <> 12) AS booked,
           count(DISTINCT contact_id) FILTER (stage_name = 'COE Received') AS enrolled,
           count(DISTINCT contact_id) FILTER (stage_name IN ('COE Received', 'Initial Received'))
               AS initial,
           count(DISTINCT contact_id) FILTER (stage_name IN (
               'COE Received', 'Initial Received', 'Initial Requested', 'Post Consultation'))
                   AS showed
    FROM fresh_contacts
    LEFT JOIN (FROM current_deals WHERE pipeline_name = 'L2C-Education') USING (contact_id)
)
SELECT 'step' AS section, * FROM steps UNPIVOT (contacts FOR label IN (COLUMNS(*)))
UNION ALL
SELECT 'pipeline', pipeline_name, count(DISTINCT contact_id)
FROM fresh_contacts JOIN current_deals USING (contact_id)
WHERE pipeline_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'office', coalesce(office, 'Sydney'), count(DISTINCT contact_id)
FROM fresh_contacts JOIN current_appointments USING (contact_id)
WHERE is_tracked GROUP BY ALL
