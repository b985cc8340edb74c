-- uses: web_figures
SELECT report_date, sum(if(report = 'sessions', w.sessions, 0))::BIGINT AS sessions,
       sum(if(report = 'sessions', w.sessions * (1 - bounce_rate), 0))::DECIMAL(18, 4)
           AS engaged_sessions,
       sum(if(is_key_event, event_count, 0))::BIGINT AS key_events,
       sum(if(is_search_total, click_count, 0))::BIGINT AS search_clicks,
       sum(if(is_search_total, impressions, 0))::BIGINT AS search_impressions,
       sum(avg_position * impressions) FILTER (is_search_total) / nullif(search_impressions, 0)
           AS search_position
FROM web_figures w
WHERE in_month AND (report = 'sessions' OR is_key_event OR is_search_total)
GROUP BY report_date
