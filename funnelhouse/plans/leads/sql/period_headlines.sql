-- The headline leads of each row of `periods`.
-- uses: period_attribution, campaign_accounts
SELECT l.*, campaign_key, account_label
FROM period_attribution l
LEFT JOIN campaign_accounts
  ON campaign_key = if(lead_source = 'Paid Social', lower(campaign), NULL)
      .regexp_replace('%7c|%2f|%2b|%20|%26', ' ', 'g').regexp_replace('[^a-z0-9]', '', 'g')
WHERE is_fresh AND (lead_source <> 'Paid Social' OR campaign_key IS NOT NULL)
