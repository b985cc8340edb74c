-- uses: current_ad_rows, current_page_records
WITH candidates AS (
    SELECT campaign_name, 'delivery' AS origin, account_id, seq FROM current_ad_rows
    UNION ALL
    SELECT record ->> 'name', 'list', record ->> 'account_id', seq
    FROM current_page_records WHERE feed = 'ad_campaigns'
)
SELECT lower(campaign_name).regexp_replace('%7c|%2f|%2b|%20|%26', ' ', 'g')
           .regexp_replace('[^a-z0-9]', '', 'g') AS campaign_key,
       origin, account_id, k.name AS account_label
FROM candidates JOIN crm_catalog k ON k.kind = 'ad_account' AND k.id = account_id
WHERE campaign_key <> '' AND k.name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_key ORDER BY origin, seq DESC, account_id) = 1
