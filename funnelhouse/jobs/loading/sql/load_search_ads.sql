-- uses: page_records, daily_ad_rows
SELECT 'search' AS network, record ->> '$.campaign.id' AS campaign_id,
       try_cast(record ->> '$.segments.date' AS DATE) AS report_date,
       (coalesce((record ->> '$.metrics.cost_micros')::BIGINT, 0) * 0.000001)::DECIMAL(18, 6)
           AS spend,
       coalesce((record ->> '$.metrics.impressions')::BIGINT, 0) AS impressions,
       coalesce((record ->> '$.metrics.clicks')::BIGINT, 0) AS clicks,
       coalesce((record ->> '$.metrics.conversions')::DOUBLE, 0) AS conversions
FROM page_records
WHERE feed = 'search_ads' AND campaign_id IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY campaign_id, report_date ORDER BY seq DESC, n DESC) = 1
UNION ALL
SELECT 'social', campaign_id, report_date, sum(spend)::DECIMAL(18, 6), sum(impressions)::BIGINT,
       sum(clicks)::BIGINT, NULL
FROM daily_ad_rows
GROUP BY campaign_id, report_date
