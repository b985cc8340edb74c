-- uses: periods=month_and_prior, period_headlines, daily_ad_rows
WITH segments AS (
    SELECT 'All' AS segment
    UNION SELECT name FROM crm_catalog WHERE kind = 'ad_account' AND name IS NOT NULL
), totals AS (
    SELECT segment, p.tag, count(contact_id) AS leads, count(*) FILTER (l.booked) AS booked,
           count(*) FILTER (l.showed) AS showed,
           (SELECT coalesce(sum(spend), 0) FROM daily_ad_rows a
            WHERE report_date BETWEEN p.since AND p.until AND segment IN ('All', a.account_label))
               AS spend
    FROM segments JOIN periods p ON true
    LEFT JOIN period_headlines l ON l.tag = p.tag AND segment IN ('All', l.account_label)
    GROUP BY segment, p.tag, p.since, p.until
), moves AS (
    SELECT segment,
           100 * (c.leads / nullif(p.leads, 0) - 1) AS leads,
           100 * (c.booked / nullif(p.booked, 0) - 1) AS booked,
           100 * (c.spend / nullif(c.booked, 0) / nullif(p.spend / nullif(p.booked, 0), 0) - 1)
               AS blended_cpa,
           100 * (c.booked / nullif(c.leads, 0) - p.booked / nullif(p.leads, 0)) AS booking_rate,
           100 * (c.showed / nullif(c.booked, 0) - p.showed / nullif(p.booked, 0)) AS show_rate
    FROM totals c JOIN totals p USING (segment)
    WHERE c.tag = 'current' AND p.tag = 'prior'
), changes AS (
    FROM moves UNPIVOT INCLUDE NULLS (change FOR rule IN (COLUMNS(* EXCLUDE (segment))))
    UNION ALL
    SELECT segment, 'query_share', 100 * queries / nullif(queries + leads, 0)
    FROM totals, (SELECT count(*) AS queries FROM period_attribution
                  WHERE tag = 'current' AND lead_source = 'Queries')
    WHERE segment = 'All' AND tag = 'current'
)
SELECT * EXCLUDE (size),
       CASE WHEN change IS NULL THEN NULL
            WHEN rule = 'query_share' THEN if(size > 35, 'warn', 'steady')
            WHEN NOT if(rule LIKE '%rate', if(segment = 'All', size >= 2, size > 1), size > 5)
                THEN 'steady'
            WHEN (change > 0) = (rule = 'blended_cpa') THEN 'warn'
            ELSE 'good' END AS level
FROM (SELECT *, round(abs(change), 9) AS size FROM changes)
