-- uses: social_contacts, deal_campaigns, current_submissions
SELECT email, min(created_utc) AS old_opp_created,
       string_agg(DISTINCT deal_campaign, ' ; ' ORDER BY deal_campaign) AS old_sources,
       max(sent_utc) AS new_form_date,
       first(campaign || if(utm_content <> '', ' -- ' || utm_content, '')
             ORDER BY submitted_at DESC, submission_id DESC) FILTER (campaign IS NOT NULL)
           AS new_source
FROM social_contacts JOIN deal_campaigns USING (contact_id)
JOIN current_submissions USING (contact_id)
WHERE email <> '' AND created_utc < '2026-07-01'
  AND kind = 'form' AND sent_utc BETWEEN '2026-07-01' AND '2026-07-31'
GROUP BY email
