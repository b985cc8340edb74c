-- uses: dated_web_rows
SELECT * EXCLUDE (seq, pulled_at)
FROM dated_web_rows
QUALIFY row_number() OVER (
    PARTITION BY site, report, report_date, session_source, session_medium, country, city,
                 page_path, event_name, dimension_name, dimension_value
    ORDER BY seq DESC) = 1
