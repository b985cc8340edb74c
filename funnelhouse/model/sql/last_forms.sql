-- uses: current_submissions
SELECT * FROM current_submissions
WHERE contact_id IS NOT NULL AND kind = 'form'
QUALIFY row_number() OVER (
    PARTITION BY contact_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1
