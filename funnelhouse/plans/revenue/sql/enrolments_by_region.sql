-- uses: current_deals, current_contacts, roster
WITH enrolled AS (
    SELECT contact_id, min(office) AS office
    FROM current_deals LEFT JOIN roster ON member_id = assigned_to
    WHERE is_enrolled AND created_utc BETWEEN '2026-07-01' AND '2026-07-31'
    GROUP BY contact_id
)
SELECT coalesce(office, replace(c.region, 'Unidentified', 'Others')) AS region,
       count(*) AS enrolments
FROM enrolled JOIN current_contacts c USING (contact_id)
GROUP BY ALL
