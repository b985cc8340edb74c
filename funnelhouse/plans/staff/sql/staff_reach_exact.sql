-- uses: outreach
SELECT coalesce(user_id, '(all)') AS user_id, coalesce(month, 'all') AS period,
       min(day) AS first_day, max(day) AS last_day, count(DISTINCT contact_id) AS contacts
FROM (SELECT *, strftime(day, '%Y-%m') AS month FROM outreach)
GROUP BY CUBE (user_id, month)
HAVING count(*) > 0
