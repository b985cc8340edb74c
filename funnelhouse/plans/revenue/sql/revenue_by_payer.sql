-- uses: succeeded_payments, current_contacts, load_contacts, last_forms
WITH payers AS (
    SELECT contact_id, sum(net)::DECIMAL(18, 2) AS revenue, max(paid_utc) AS last_payment_date
    FROM succeeded_payments WHERE paid_utc BETWEEN '2026-07-01' AND '2026-07-31' GROUP BY ALL
)
SELECT contact_id, c.email,
       CASE WHEN campaign <> '' OR 'paid social' IN (lower(session_source), lower(event_source))
              OR source_class = 'meta_paid' THEN 'Paid Social'
            WHEN lower(event_source) = 'organic search'
              OR source_class IN ('organic_seo', 'website_form') THEN 'Organic Search'
            WHEN 'referral' IN (lower(event_source), lower(first_source)) THEN 'Referral'
            WHEN lower(event_source) IN ('direct', 'direct traffic') THEN 'Direct'
            WHEN lower(event_source) = 'social media' THEN 'Social media'
            ELSE 'Other / Unknown' END AS source,
       revenue, last_payment_date
FROM payers
JOIN current_contacts c USING (contact_id)
JOIN load_contacts USING (contact_id)
LEFT JOIN last_forms USING (contact_id)
