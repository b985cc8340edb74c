-- uses: periods=report_month, period_cohorts
SELECT contact_id, lead_date, is_created, is_revived, booked, booked_date, calendar_id, showed,
       upcoming
FROM period_cohorts
