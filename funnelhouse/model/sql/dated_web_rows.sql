-- All landed web rows with a readable date, labels filled and missing figures as 0.
SELECT seq, pulled_at, site, report, day AS report_date,
       coalesce(nullif(COLUMNS(['session_source', 'session_medium', 'country', 'city', 'page_path',
                                'event_name', 'dimension_name', 'dimension_value']), ''), '(none)'),
       coalesce(COLUMNS(['sessions', 'engaged_sessions', 'total_users', 'active_users', 'new_users',
                         'page_views', 'key_events', 'event_count', 'click_count', 'impressions',
                         'bounce_rate', 'avg_position']), '0')
FROM (
    SELECT *,
           CASE WHEN report = 'search' AND regexp_full_match(report_date, '\d{4}-\d\d-\d\d')
                    THEN try_strptime(report_date, '%Y-%m-%d')
                WHEN report <> 'search' AND regexp_full_match(report_date, '\d{8}')
                    THEN try_strptime(report_date, '%Y%m%d') END::DATE AS day
    FROM web_reports
)
WHERE day IS NOT NULL
