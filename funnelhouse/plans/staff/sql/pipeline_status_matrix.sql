-- uses: current_deals
WITH deals AS (
    SELECT pipeline_name, contact_id, coalesce(lower(status), '') AS status
    FROM current_deals WHERE created_local BETWEEN '2026-07-01' AND '2026-07-31'
    UNION ALL
    SELECT name, NULL, NULL FROM crm_catalog WHERE kind = 'pipeline'
)
SELECT pipeline_name, grouping(pipeline_name) = 1 AS is_total,
       count(DISTINCT contact_id) FILTER (status = 'open') AS open,
       count(DISTINCT contact_id) FILTER (status = 'won') AS won,
       count(DISTINCT contact_id) FILTER (status = 'lost') AS lost,
       count(DISTINCT contact_id) FILTER (status = 'abandoned') AS abandoned,
       count(DISTINCT contact_id) FILTER (status NOT IN ('open', 'won', 'lost', 'abandoned')) AS other,
       count(DISTINCT contact_id) AS total
FROM deals
GROUP BY ROLLUP (pipeline_name)
