-- uses: warehouse_audit
SELECT CASE table_name WHEN 'daily_kpi_rollup' THEN 'agg_daily_kpis'
                       WHEN 'load_ad_windows' THEN 'fact_ad_windows'
                       ELSE table_name END AS subject,
       rule, checked, violations, last_pulled
FROM warehouse_audit
WHERE rule IN ('id_missing', 'lead_identity', 'negative_value')
