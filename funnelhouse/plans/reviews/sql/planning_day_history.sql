-- uses: periods=last_days, monthly_figures
SELECT * FROM monthly_figures WHERE leads > 0
