SELECT account_id, coalesce(a.campaign_id, '') AS campaign_id, date_start AS report_date,
       coalesce(nullif(a.country, ''), '(none)') AS country, seq,
       coalesce(try_cast(spend AS DECIMAL(12, 2)), 0) AS spend,
       coalesce(try_cast(impressions AS BIGINT), 0) AS impressions,
       coalesce(try_cast(click_count AS BIGINT), 0) AS clicks
FROM ad_insights a
WHERE grain = 'day' AND date_start >= (pulled_at AT TIME ZONE 'UTC')::DATE - 30
QUALIFY row_number() OVER (
    PARTITION BY account_id, coalesce(a.campaign_id, ''), date_start,
                 coalesce(nullif(a.country, ''), '(none)')
    ORDER BY seq DESC) = 1
