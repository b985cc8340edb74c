-- uses: daily_kpi_rollup
SELECT kpi_date, total_leads, bookings, shows, no_shows, new_opportunities, won_opportunities,
       value_added
FROM daily_kpi_rollup
