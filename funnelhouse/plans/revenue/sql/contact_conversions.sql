-- uses: periods=report_month, period_conversions
SELECT * EXCLUDE (tag) FROM period_conversions
