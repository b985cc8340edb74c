-- uses: current_deals
WITH deals AS (
    SELECT *, CASE WHEN stage_name ILIKE 'new lead%' OR stage_name ILIKE 'no show%' THEN 1
                   WHEN stage_name ILIKE 'pre sales (1)%' THEN 2
                   WHEN stage_name ILIKE 'pre sales (2)%' THEN 3
                   WHEN stage_name ILIKE 'booking link%' THEN 4
                   WHEN stage_name ILIKE 'post consultation%' THEN 5
                   ELSE 6 END AS rank
    FROM current_deals WHERE created_local BETWEEN '2026-07-01' AND '2026-07-31'
), links AS (
    SELECT id, unnest(followers) AS follower_id FROM deals UNION SELECT id, '(all)' FROM deals
    UNION SELECT NULL, '(all)'
)
SELECT follower_id, count(deals.id) AS total_opps, count(*) FILTER (rank >= 2) AS presales_1,
       count(*) FILTER (rank >= 3) AS presales_2, count(*) FILTER (rank >= 4) AS link_shared,
       count(*) FILTER (rank >= 5) AS post_consultation,
       count(*) FILTER (stage_name ILIKE 'no show%') AS no_show,
       count(*) FILTER (lower(status) = 'lost') AS lost,
       count(*) FILTER (lower(status) = 'open') AS open_opps
FROM links LEFT JOIN deals USING (id)
WHERE follower_id <> ''
GROUP BY follower_id
