-- uses: daily_ad_rows
SELECT * FROM daily_ad_rows WHERE report_date BETWEEN '2026-07-01' AND '2026-07-31'
