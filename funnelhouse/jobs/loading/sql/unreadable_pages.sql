SELECT DISTINCT feed, file_name, seq, pulled_at,
       CASE WHEN body IS NULL THEN 'no body'
            WHEN NOT json_valid(body) THEN 'broken JSON'
            WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no record list'
       END AS problem
FROM landed_files
WHERE feed IN ('charges', 'balance', 'search_ads', 'ad_campaigns') AND problem IS NOT NULL
