-- uses: periods=month_and_prior, period_headlines, period_conversions, daily_ad_rows
WITH totals AS (
    SELECT tag,
           (SELECT count(*) FROM period_headlines l WHERE l.tag = p.tag) AS leads,
           (SELECT count(*) FROM period_headlines l WHERE l.tag = p.tag AND l.booked) AS booked,
           (SELECT count(*) FROM period_headlines l WHERE l.tag = p.tag AND l.showed) AS showed,
           (SELECT count(*) FROM period_headlines l
            WHERE l.tag = p.tag AND lead_source = 'Paid Social') AS paid,
           (SELECT count(*) FROM period_attribution l
            WHERE l.tag = p.tag AND lead_source = 'Queries') AS queries,
           (SELECT count(*) FROM period_conversions c WHERE c.tag = p.tag) AS conversions,
           (SELECT 1.52 * coalesce(sum(spend), 0) FROM daily_ad_rows
            WHERE report_date BETWEEN p.since AND p.until) AS ad_spend,
           (SELECT coalesce(sum(net), 0)
            FROM succeeded_payments SEMI JOIN current_contacts USING (contact_id)
            WHERE paid_utc BETWEEN p.since AND p.until) AS revenue
    FROM periods p
), metrics AS (
    SELECT tag, COLUMNS(* EXCLUDE (tag, paid))::DOUBLE, booked / nullif(leads, 0) AS booking_rate,
           showed / nullif(booked, 0) AS show_rate, ad_spend / nullif(leads, 0) AS blended_cpl,
           ad_spend / nullif(booked, 0) AS blended_cpa, ad_spend / nullif(paid, 0) AS paid_cpl
    FROM totals
), sides AS (
    SELECT metric, max(value) FILTER (tag = 'current') AS current_value,
           max(value) FILTER (tag = 'prior') AS prior_value
    FROM metrics UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (tag))))
    GROUP BY metric
)
SELECT *, 100 * (current_value - prior_value) / nullif(prior_value, 0) AS pct_change,
       if(metric LIKE '%rate', 100 * (current_value - prior_value), NULL) AS point_change,
       CASE WHEN current_value = prior_value THEN NULL
            WHEN metric IN ('ad_spend', 'blended_cpl', 'blended_cpa', 'paid_cpl')
                THEN current_value < prior_value
            ELSE current_value > prior_value END AS is_good
FROM sides
