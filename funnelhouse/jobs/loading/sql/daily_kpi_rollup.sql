-- uses: current_contacts, current_appointments, current_deals, load_stages, daily_ad_rows
-- uses: load_web_reports
WITH days AS (
    SELECT generate_series::DATE AS day
    FROM generate_series(DATE '2024-01-01', DATE '2026-08-05', INTERVAL 1 DAY)
), people AS (
    SELECT added_utc AS day, count(*) AS n, count(*) FILTER (source_class = 'meta_paid') AS paid
    FROM current_contacts GROUP BY day
), meetings AS (
    SELECT held_utc AS day, count(*) AS n, count(*) FILTER (outcome = 'show') AS came,
           count(*) FILTER (outcome = 'noshow') AS missed
    FROM current_appointments GROUP BY day
), opened AS (
    SELECT created_utc AS day, count(*) AS n, sum(monetary_value) AS worth,
           count(*) FILTER (status = 'won') AS won,
           sum(monetary_value) FILTER (status = 'won') AS won_worth
    FROM current_deals GROUP BY day
), moved AS (
    SELECT updated_utc AS day, count(*) FILTER (funnel_step = 'initial_requested') AS requested,
           count(*) FILTER (funnel_step = 'paid') AS paid,
           count(*) FILTER (funnel_step = 'coe_voe') AS confirmed
    FROM current_deals JOIN load_stages USING (pipeline_id, stage_order) GROUP BY day
), ads AS (
    SELECT report_date AS day, sum(spend) AS spend FROM daily_ad_rows GROUP BY day
), visits AS (
    SELECT report_date AS day, sum(sessions) AS n, sum(active_users) AS users
    FROM load_web_reports WHERE report = 'sessions' GROUP BY day
), searches AS (
    SELECT report_date AS day, sum(click_count) AS clicks, sum(impressions) AS impressions
    FROM load_web_reports WHERE report = 'search' AND dimension_name = 'device' GROUP BY day
)
SELECT day AS kpi_date, coalesce(people.n, 0) AS total_leads,
       coalesce(people.paid, 0) AS paid_leads,
       total_leads - paid_leads AS organic_leads, coalesce(meetings.n, 0) AS bookings,
       coalesce(came, 0) AS shows, coalesce(missed, 0) AS no_shows,
       coalesce(opened.n, 0) AS new_opportunities,
       coalesce(worth, 0)::DECIMAL(18, 2) AS value_added, coalesce(won, 0) AS won_opportunities,
       coalesce(won_worth, 0)::DECIMAL(18, 2) AS won_value,
       coalesce(requested, 0) AS initials_requested, coalesce(moved.paid, 0) AS paid_count,
       coalesce(confirmed, 0) AS coe_voe, coalesce(spend, 0)::DECIMAL(18, 2) AS ad_spend,
       coalesce(visits.n, 0)::BIGINT AS web_sessions,
       coalesce(users, 0)::BIGINT AS web_active_users,
       coalesce(clicks, 0)::BIGINT AS search_clicks,
       coalesce(impressions, 0)::BIGINT AS search_impressions,
       coalesce(ad_spend / nullif(total_leads, 0), 0) AS cpl
FROM days
LEFT JOIN people USING (day) LEFT JOIN meetings USING (day) LEFT JOIN opened USING (day)
LEFT JOIN moved USING (day) LEFT JOIN ads USING (day) LEFT JOIN visits USING (day)
LEFT JOIN searches USING (day)
