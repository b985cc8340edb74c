-- uses: month_leads, last_tracked_meetings
SELECT l.*, appointment_status, outcome, coalesce(consultant_id, 'Unassigned') AS consultant_id,
       coalesce(office, 'Unassigned') AS office
FROM month_leads l LEFT JOIN last_tracked_meetings USING (contact_id)
WHERE source_class IN ('website_form', 'organic_seo')
