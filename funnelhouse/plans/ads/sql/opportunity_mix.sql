-- uses: deal_campaigns, current_contacts, load_contacts
WITH deals AS (
    SELECT contact_id, lower(latest_source) IN ('paid social', 'social media') AS is_social,
           first_source, latest_source, latest_medium, region, pipeline_name AS pipeline, status,
           deal_campaign AS campaign
    FROM deal_campaigns JOIN current_contacts USING (contact_id)
    JOIN load_contacts USING (contact_id)
    WHERE created_utc BETWEEN '2026-07-01' AND '2026-07-31'
)
SELECT dimension, coalesce(nullif(text, ''), '(none)') AS label, count(*) AS opportunities,
       count(DISTINCT contact_id) AS contacts, count(*) FILTER (is_social) AS social_opportunities
FROM deals UNPIVOT INCLUDE NULLS (text
    FOR dimension IN (COLUMNS(* EXCLUDE (contact_id, is_social))))
GROUP BY ALL
