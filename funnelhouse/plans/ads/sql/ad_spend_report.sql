-- uses: month_ad_rows
WITH totals AS (
    SELECT CASE WHEN campaign IS NOT NULL THEN 'campaign' WHEN day IS NOT NULL THEN 'day'
                WHEN account IS NOT NULL THEN 'account' ELSE 'total' END AS level,
           coalesce(account, '(all)') AS account_label, coalesce(campaign, day, '(all)') AS item,
           (1.52 * coalesce(sum(spend), 0))::DECIMAL(18, 4) AS spend,
           coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks,
           coalesce(sum(total_leads), 0)::BIGINT AS leads
    FROM (SELECT *, coalesce(account_label, '(none)') AS account,
                 coalesce(campaign_name, '(none)') AS campaign, report_date::VARCHAR AS day
          FROM month_ad_rows)
    GROUP BY GROUPING SETS ((account, campaign), (account, day), (account), ())
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       spend / nullif(leads, 0) AS cpl
FROM totals
