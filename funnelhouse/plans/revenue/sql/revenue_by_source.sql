-- uses: revenue_by_payer
SELECT source, count(*) AS payers, sum(revenue)::DECIMAL(18, 2) AS revenue,
       max(last_payment_date) AS last_payment_date,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM revenue_by_payer
GROUP BY source
