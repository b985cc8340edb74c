-- uses: periods=goal_months, goal_tracking
SELECT p.since, p.until, count(contact_id) AS leads,
       count(*) FILTER (lead_source = 'Paid Social') AS paid_leads,
       count(*) FILTER (lead_source <> 'Paid Social') AS organic_leads,
       count(*) FILTER (l.booked) AS booked, count(*) FILTER (l.showed) AS showed,
       count(*) FILTER (contact_id IN (SELECT contact_id FROM current_deals
                                       WHERE pipeline_name = 'L2C-Visa' AND stage_order >= 1))
           AS visa_booked,
       coes, ad_spend
FROM periods p
JOIN goal_tracking ON month_start = p.since
LEFT JOIN period_attribution l ON l.tag = p.tag AND is_real
GROUP BY p.since, p.until, coes, ad_spend
