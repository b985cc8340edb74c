-- uses: load_stages, current_contacts, current_deals, load_conversations, current_messages
-- uses: current_appointments, load_payments, load_submissions, sync_tags_and_followers
-- uses: load_stage_events, stage_timeline, current_ad_rows, load_web_reports, ad_lead_bridge
-- uses: daily_kpi_rollup
SELECT 'dim_' || kind || 's' AS table_name, count(id) AS row_count
FROM unnest(['pipeline', 'calendar', 'user']) AS kinds(kind) LEFT JOIN crm_catalog USING (kind)
GROUP BY kind
UNION ALL SELECT 'fact_web_' || report, count(site)
FROM unnest(['sessions', 'daily', 'pages', 'events', 'search']) AS reports(report)
LEFT JOIN load_web_reports USING (report)
GROUP BY report
UNION ALL SELECT 'dim_stages', count(*) FROM load_stages
UNION ALL SELECT 'fact_contacts', count(*) FROM current_contacts
UNION ALL SELECT 'fact_opportunities', count(*) FROM current_deals
UNION ALL SELECT 'fact_conversations', count(*) FROM load_conversations
UNION ALL SELECT 'fact_messages', count(*) FROM current_messages
UNION ALL SELECT 'fact_appointments', count(*) FROM current_appointments
UNION ALL SELECT 'fact_payments', count(*) FROM load_payments
UNION ALL SELECT 'fact_form_submissions', count(*) FROM load_submissions WHERE kind = 'form'
UNION ALL SELECT 'fact_survey_submissions', count(*) FROM load_submissions WHERE kind = 'survey'
UNION ALL SELECT 'fact_contact_tags', count(*) FROM sync_tags_and_followers WHERE link = 'tag'
UNION ALL SELECT 'fact_opportunity_followers', count(*) FROM sync_tags_and_followers
WHERE link = 'follower'
UNION ALL SELECT 'fact_opp_stage_events', count(*) FROM load_stage_events
UNION ALL SELECT 'fact_stage_observations', count(*) FROM stage_timeline
UNION ALL SELECT 'fact_ad_daily', count(*) FROM current_ad_rows WHERE grain = 'day'
UNION ALL SELECT 'fact_ad_windows', count(*) FROM current_ad_rows WHERE grain = 'window'
UNION ALL SELECT 'bridge_lead_attribution', count(*) FROM ad_lead_bridge
UNION ALL SELECT 'agg_daily_kpis', count(*) FROM daily_kpi_rollup
