-- uses: daily_ad_rows
SELECT account_id, campaign_id, report_date, country, account_label, campaign_name, spend,
       impressions, clicks, total_leads, result_event, result_count, result_leads
FROM daily_ad_rows
