-- uses: periods=month_and_prior, daily_ad_rows
WITH totals AS (
    SELECT tag, label AS account_label, sum(spend)::DECIMAL(18, 2) AS spend,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(result_leads)::BIGINT AS leads,
           sum(if(for_leads, spend, 0))::DECIMAL(18, 2) AS objective_spend,
           sum(if(for_leads, result_leads, 0))::BIGINT AS objective_leads
    FROM (SELECT *, unnest([coalesce(account_label, '(none)'), 'All']) AS label,
                 objective IN ('OUTCOME_LEADS', 'LEAD_GENERATION', 'OUTCOME_SALES', 'CONVERSIONS',
                               'LEADS') AS for_leads
          FROM daily_ad_rows)
    JOIN periods ON report_date BETWEEN since AND until
    GROUP BY tag, label
)
SELECT tag, account_label, spend, impressions, clicks, leads,
       clicks / nullif(impressions, 0) AS ctr,
       spend / nullif(leads, 0) AS cpl, objective_spend, objective_leads,
       objective_spend / nullif(objective_leads, 0) AS objective_cpl
FROM totals
