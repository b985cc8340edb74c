-- uses: revenue_by_payer, stored_sources
SELECT coalesce(stored_campaign, '(no campaign)') AS campaign, count(*) AS payers,
       sum(revenue)::DECIMAL(18, 2) AS revenue
FROM revenue_by_payer LEFT JOIN stored_sources USING (contact_id)
GROUP BY ALL
