-- uses: periods=last_weeks, monthly_figures
SELECT * FROM monthly_figures WHERE leads > 0
