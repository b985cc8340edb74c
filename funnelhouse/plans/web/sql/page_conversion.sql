-- uses: web_figures, current_submissions
WITH views AS (
    SELECT regexp_replace(lower(page_path), '/$', '') AS page_path, sum(page_views) AS seen,
           sum(active_users) AS users
    FROM web_figures WHERE in_month AND report = 'pages' GROUP BY ALL
), fills AS (
    SELECT page_path, count(*) AS forms, count(DISTINCT contact_id) AS people
    FROM current_submissions
    WHERE kind = 'form' AND sent_utc BETWEEN '2026-07-01' AND '2026-07-31' GROUP BY ALL
)
SELECT page_path, coalesce(seen, 0)::BIGINT AS page_views,
       coalesce(users, 0)::BIGINT AS active_users,
       coalesce(forms, 0) AS form_fills, coalesce(people, 0) AS form_contacts,
       form_fills / nullif(active_users, 0) AS conv_rate
FROM views FULL JOIN fills USING (page_path)
WHERE page_path NOT IN ('', '/')
