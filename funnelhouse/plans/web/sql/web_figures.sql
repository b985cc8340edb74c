-- Each web row's part in the key events and search totals.
-- uses: load_web_reports
SELECT *,
       report = 'events' AND event_name IN ('contact_us', 'generate_lead', 'book_consultation_page',
                                            'blogs_to_consultation') AS is_key_event,
       report = 'search' AND dimension_name = 'device' AS is_search_total,
       report_date BETWEEN '2026-07-01' AND '2026-07-31' AS in_month
FROM load_web_reports
