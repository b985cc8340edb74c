-- uses: periods=review_weeks, period_conversions, last_valid_meetings
SELECT date_trunc('week', changed_date)::DATE AS week_start,
       coalesce(consultant_id, 'Unassigned') AS consultant_id, count(*) AS enrolments
FROM period_conversions LEFT JOIN last_valid_meetings USING (contact_id)
WHERE conv_type = 'COE'
GROUP BY ALL
