-- uses: load_ad_windows
SELECT coalesce(account_label, '(none)') AS account_label,
       coalesce(campaign_name, '(none)') AS campaign_name,
       sum(COLUMNS(['form_leads', 'pixel_leads', 'pixel_custom', 'messenger_leads', 'call_leads',
                    'total_leads']))::BIGINT
FROM load_ad_windows w JOIN current_ad_rows a USING (account_id, campaign_id, date_start)
WHERE is_latest AND grain = 'window' AND a.date_stop IS NOT DISTINCT FROM w.date_stop
GROUP BY ALL
HAVING sum(form_leads + pixel_leads + pixel_custom + messenger_leads + call_leads) > 0
