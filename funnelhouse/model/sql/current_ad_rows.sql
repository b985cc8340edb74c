SELECT a.* REPLACE (
           coalesce(campaign_id, '') AS campaign_id,
           coalesce(nullif(country, ''), '(none)') AS country,
           coalesce(try_cast(spend AS DECIMAL(12, 2)), 0) AS spend,
           coalesce(try_cast(impressions AS BIGINT), 0) AS impressions,
           coalesce(try_cast(reach AS BIGINT), 0) AS reach,
           coalesce(try_cast(link_clicks AS BIGINT), 0) AS link_clicks),
       coalesce(try_cast(click_count AS BIGINT), 0) AS clicks, k.name AS account_label
FROM ad_insights a
LEFT JOIN crm_catalog k ON k.kind = 'ad_account' AND k.id = a.account_id
WHERE date_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY grain, account_id, coalesce(a.campaign_id, ''), date_start,
                 if(grain = 'day', coalesce(nullif(a.country, ''), '(none)'), date_stop::VARCHAR)
    ORDER BY seq DESC) = 1
