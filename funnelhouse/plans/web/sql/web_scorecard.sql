-- uses: periods=month_and_prior, web_figures
SELECT tag,
       sum(if(report = 'daily', COLUMNS(['sessions', 'engaged_sessions', 'total_users',
                                         'active_users']), 0))::BIGINT,
       sum(w.engaged_sessions) FILTER (report = 'daily')
           / nullif(sum(w.sessions) FILTER (report = 'daily'), 0) AS engagement_rate,
       sum(if(is_key_event, event_count, 0))::BIGINT AS key_events,
       sum(if(is_search_total, click_count, 0))::BIGINT AS search_clicks,
       sum(if(is_search_total, impressions, 0))::BIGINT AS search_impressions,
       sum(w.avg_position * impressions) FILTER (is_search_total) / nullif(search_impressions, 0)
           AS avg_position
FROM web_figures w JOIN periods ON report_date BETWEEN since AND until
GROUP BY tag
