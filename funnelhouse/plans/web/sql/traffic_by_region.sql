-- uses: web_figures, city_regions
SELECT if(city = '(none)', 'Unidentified', r.region) AS region, report_date,
       sum(w.sessions)::BIGINT AS sessions,
       sum(w.sessions * (1 - bounce_rate))::DECIMAL(18, 4) AS engaged_sessions,
       sum(active_users)::BIGINT AS active_users, sum(key_events)::BIGINT AS key_events
FROM web_figures w LEFT JOIN city_regions r USING (city)
WHERE in_month AND report = 'sessions'
GROUP BY ALL
