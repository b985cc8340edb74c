-- uses: periods=report_month, period_headlines, contact_conversions
WITH totals AS (
    SELECT coalesce(source_group, 'Total') AS source_group, count(*) AS leads,
           coalesce(sum(n_opps), 0)::BIGINT AS opportunities, count(*) FILTER (booked) AS booked,
           count(*) FILTER (showed) AS showed, count(*) FILTER (upcoming) AS upcoming,
           count(*) FILTER (lower(status) = 'open') AS open_leads,
           count(*) FILTER (lower(status) = 'won') AS won_leads,
           count(*) FILTER (lower(status) IN ('lost', 'abandoned')) AS lost_leads,
           leads - open_leads - won_leads - lost_leads AS no_opportunity,
           count(*) FILTER (contact_id IN (SELECT contact_id FROM contact_conversions)) AS converted
    FROM period_headlines GROUP BY ROLLUP (source_group)
)
SELECT *, coalesce(booked / nullif(leads, 0), 0) AS booking_rate,
       coalesce(showed / nullif(booked, 0), 0) AS show_rate,
       coalesce(leads / nullif((SELECT count(*) FROM period_headlines), 0), 0) AS lead_share
FROM totals
