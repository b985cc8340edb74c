-- uses: periods=report_month, period_attribution
SELECT contact_id, lead_date, lead_source FROM period_attribution
