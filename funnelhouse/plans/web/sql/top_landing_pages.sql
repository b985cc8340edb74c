-- uses: headline_leads, page_conversion
WITH last_pages AS (
    SELECT contact_id,
           first(page_path ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) AS path
    FROM current_submissions WHERE kind = 'form' AND page_path IS NOT NULL GROUP BY contact_id
), totals AS (
    SELECT if(path <> '/', path, '(no landing page)') AS landing_page, count(*) AS leads,
           count(*) FILTER (booked) AS bookings
    FROM headline_leads LEFT JOIN last_pages USING (contact_id)
    WHERE lead_source = 'Organic Search' GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY leads DESC, landing_page)::INT AS rank, totals.*,
       bookings / leads AS booking_rate, page_views, active_users
FROM totals LEFT JOIN page_conversion ON page_path = landing_page
QUALIFY rank <= 25
