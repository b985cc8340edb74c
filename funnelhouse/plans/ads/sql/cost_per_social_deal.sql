-- uses: periods=month_and_prior, ad_scorecard, current_deals, load_contacts
WITH totals AS (
    SELECT p.tag, coalesce(objective_spend, 0) AS spend,
           (SELECT count(*) FROM current_deals JOIN load_contacts USING (contact_id)
            WHERE pipeline_name = 'L2C-Education' AND created_utc BETWEEN since AND until
              AND lower(first_source) IN ('paid social', 'paid_social')) AS deals
    FROM periods p LEFT JOIN ad_scorecard a ON a.tag = p.tag AND account_label = 'All'
)
SELECT *, spend / nullif(deals, 0) AS cost_per_deal FROM totals
