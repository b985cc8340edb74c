-- uses: month_ad_rows
SELECT coalesce(account_label, '(none)') AS account_label,
       coalesce(campaign_name, '(none)') AS campaign_name, sum(spend)::DECIMAL(18, 2) AS spend,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(result_leads)::BIGINT AS leads, sum(total_leads)::BIGINT AS total_leads,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr,
       sum(spend) / nullif(sum(result_leads), 0) AS cpl
FROM month_ad_rows
GROUP BY ALL
