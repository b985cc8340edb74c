-- uses: revenue_by_payer, current_deals
WITH lines AS (
    SELECT contact_id, first(pipeline_name ORDER BY created_at DESC NULLS LAST, id DESC) AS pipeline
    FROM current_deals WHERE pipeline_name IS NOT NULL GROUP BY contact_id
)
SELECT CASE WHEN pipeline IN ('L2C-Visa', 'CLT-Visa', 'CLT-Admission') THEN 'Visa applications'
            WHEN pipeline = 'L2C-Education' THEN 'Education placements'
            WHEN pipeline = 'L2C-Skills' THEN 'Skills'
            WHEN pipeline IS NOT NULL THEN 'Other'
            ELSE 'Paid consultations' END AS service,
       region, count(*) AS payers, sum(revenue)::DECIMAL(18, 2) AS revenue
FROM revenue_by_payer JOIN current_contacts USING (contact_id) LEFT JOIN lines USING (contact_id)
GROUP BY ALL
