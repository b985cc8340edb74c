-- uses: periods=trailing_weeks, period_lead_metrics
SELECT * FROM period_lead_metrics
