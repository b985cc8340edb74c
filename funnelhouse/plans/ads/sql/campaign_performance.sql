-- uses: periods=report_month, period_headlines, month_ad_rows, contact_conversions
WITH ads AS (
    SELECT lower(campaign_name).regexp_replace('%7c|%2f|%2b|%20|%26', ' ', 'g')
               .regexp_replace('[^a-z0-9]', '', 'g') AS campaign_key,
           sum(spend) AS cost, sum(impressions) AS views, sum(link_clicks) AS visits
    FROM month_ad_rows GROUP BY ALL
), paid AS (
    SELECT campaign_key, count(*) AS n, count(*) FILTER (booked) AS bookings,
           count(*) FILTER (showed) AS shows, avg(booked_date - lead_date) AS days_to_book,
           count(*) FILTER (contact_id IN (SELECT contact_id FROM contact_conversions)) AS clients
    FROM period_headlines WHERE lead_source = 'Paid Social' GROUP BY campaign_key
)
SELECT campaign_key, account_label, (1.52 * coalesce(cost, 0))::DECIMAL(18, 4) AS spend,
       coalesce(views, 0)::BIGINT AS impressions, coalesce(visits, 0)::BIGINT AS link_clicks,
       coalesce(n, 0) AS leads, coalesce(bookings, 0) AS booked, coalesce(shows, 0) AS showed,
       coalesce(clients, 0) AS converted, spend / nullif(leads, 0) AS cpl,
       spend / nullif(booked, 0) AS cpa, spend / nullif(link_clicks, 0) AS cost_per_click,
       1000 * (spend / nullif(impressions, 0)) AS cpm,
       100 * link_clicks / nullif(impressions, 0) AS link_ctr,
       booked / nullif(leads, 0) AS booking_rate, showed / nullif(booked, 0) AS show_rate,
       days_to_book, spend > 0 OR impressions > 0 AS is_active
FROM ads FULL JOIN paid USING (campaign_key) LEFT JOIN campaign_accounts USING (campaign_key)
WHERE campaign_key <> ''
