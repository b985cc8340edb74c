-- uses: periods=goal_months, period_attribution, period_conversions, daily_ad_rows
WITH totals AS (
    SELECT since AS month_start,
           (SELECT count(*) FROM period_attribution l WHERE l.tag = p.tag AND is_real) AS leads,
           (SELECT count(*) FROM period_conversions c WHERE c.tag = p.tag AND conv_type = 'COE')
               AS coes,
           (SELECT 1.52 * coalesce(sum(spend), 0) FROM daily_ad_rows
            WHERE report_date BETWEEN since AND until)::DECIMAL(18, 4) AS ad_spend
    FROM periods p
)
SELECT *, 50 * pow(1.16, date_diff('month', DATE '2025-10-01', month_start)) AS coe_target,
       coes / coe_target AS attainment, ad_spend / nullif(leads, 0) AS cost_per_lead,
       ad_spend / nullif(coes, 0) AS cost_per_coe,
       coe_target * leads / nullif(coes, 0) AS leads_needed,
       round(1.16 * greatest(leads, lag(leads) OVER (ORDER BY month_start), 1))::BIGINT
           AS suggested_leads
FROM totals
