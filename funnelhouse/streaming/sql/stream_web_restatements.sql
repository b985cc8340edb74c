-- uses: dated_web_rows
WITH stored AS (
    SELECT * FROM dated_web_rows
    WHERE report_date >= (pulled_at AT TIME ZONE 'UTC')::DATE - if(report = 'search', 14, 2)
    QUALIFY row_number() OVER (
        PARTITION BY site, report, report_date, session_source, session_medium, country, city,
                     page_path, event_name, dimension_name, dimension_value
        ORDER BY seq DESC) = 1
)
SELECT report, dimension_name, report_date, count(*) AS stored_rows,
       sum(sessions)::BIGINT AS sessions, sum(page_views)::BIGINT AS page_views,
       sum(event_count)::BIGINT AS event_count, sum(click_count)::BIGINT AS clicks,
       sum(impressions)::BIGINT AS impressions
FROM stored
GROUP BY ALL
