-- uses: periods=review_weeks, period_headlines, roster, daily_ad_rows
WITH segments AS (
    SELECT lead_date, booked, showed, 'paid' AS block, account_label AS segment
    FROM period_headlines WHERE lead_source = 'Paid Social'
    UNION ALL
    SELECT lead_date, booked, showed, 'organic', source_group
    FROM period_headlines WHERE lead_source <> 'Paid Social'
    UNION ALL
    SELECT lead_date, booked, showed, 'consultant', consultant_id
    FROM period_headlines JOIN roster ON member_id = calendar_id WHERE booked
), people AS (
    SELECT date_trunc('week', lead_date)::DATE AS week_start, block, segment, count(*) AS n,
           count(*) FILTER (booked) AS bookings, count(*) FILTER (showed) AS shows
    FROM segments GROUP BY ALL
), ads AS (
    SELECT date_trunc('week', report_date)::DATE AS week_start, 'paid' AS block,
           account_label AS segment, sum(spend) AS cost, sum(link_clicks) AS visits
    FROM daily_ad_rows JOIN periods ON report_date BETWEEN since AND until
    WHERE account_label IS NOT NULL GROUP BY ALL
)
SELECT week_start, block, segment, coalesce(n, 0) AS leads, coalesce(bookings, 0) AS booked,
       coalesce(shows, 0) AS showed, showed / nullif(booked, 0) AS show_rate,
       if(block = 'paid', 1.52 * coalesce(cost, 0), NULL)::DECIMAL(18, 4) AS spend,
       if(block = 'paid', coalesce(visits, 0), NULL)::BIGINT AS link_clicks,
       spend / nullif(leads, 0) AS cpl, spend / nullif(booked, 0) AS cost_per_booking
FROM people FULL JOIN ads USING (week_start, block, segment)
