-- uses: landed_crm_rows, crm_feed_names, current_contacts, current_deals, current_appointments
-- uses: daily_kpi_rollup, load_ad_windows, ad_lead_bridge
WITH landed AS (
    SELECT feed, count(seq) AS n, count(id) AS with_id, count(DISTINCT id) AS ids,
           max(pulled_at) AS last_pulled
    FROM crm_feed_names LEFT JOIN landed_crm_rows USING (feed) GROUP BY feed
), records AS (
    SELECT feed, id AS record_id, arg_max_null(contact_id, seq) AS contact_id
    FROM landed_crm_rows WHERE id IS NOT NULL GROUP BY feed, id
), findings AS (
    SELECT feed AS table_name, 'id_missing' AS rule, n AS checked, n - with_id AS violations
    FROM landed
    UNION ALL SELECT feed, 'id_repeated', n, with_id - ids FROM landed
    UNION ALL
    SELECT feed, 'contact_unknown', count(record_id), count(record_id) - count(c.id)
    FROM crm_feed_names LEFT JOIN records USING (feed)
    LEFT JOIN current_contacts c USING (contact_id)
    WHERE feed <> 'crm_contacts' GROUP BY feed
    UNION ALL
    SELECT 'crm_opportunities', 'stage_unknown', count(*), count(*) - count(stage_order)
    FROM current_deals
    UNION ALL
    SELECT 'crm_appointments', 'calendar_unknown', count(*), count(*) - count(k.id)
    FROM current_appointments LEFT JOIN crm_catalog k ON k.kind = 'calendar' AND k.id = calendar_id
    UNION ALL
    SELECT 'daily_kpi_rollup', 'lead_identity', count(*),
           count(*) FILTER (total_leads <> paid_leads + organic_leads) FROM daily_kpi_rollup
    UNION ALL
    SELECT 'daily_kpi_rollup', 'negative_value', count(*),
           count(*) FILTER (ad_spend < 0 OR value_added < 0 OR won_value < 0) FROM daily_kpi_rollup
    UNION ALL
    SELECT 'load_ad_windows', 'lead_identity', count(*),
           count(*) FILTER (total_leads <> form_leads + pixel_leads + pixel_custom)
    FROM load_ad_windows
    UNION ALL
    SELECT 'ad_lead_bridge', 'contact_unknown', count(*), count(*) - count(c.id)
    FROM ad_lead_bridge LEFT JOIN current_contacts c USING (contact_id)
)
SELECT findings.*, last_pulled FROM findings LEFT JOIN landed ON feed = table_name
