-- uses: periods=report_month, period_headlines
SELECT contact_id, lead_date, lead_source, source_group, campaign_key, account_label, booked, showed
FROM period_headlines
