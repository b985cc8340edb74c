-- Every form with the label to write back for it.
-- uses: current_submissions, generic_labels
SELECT s.*,
       CASE WHEN (label IS NULL OR label IN (FROM generic_labels)) AND k.name <> '' THEN k.name
            ELSE label END AS latest_source
FROM current_submissions s
LEFT JOIN crm_catalog k ON k.kind = 'form' AND k.id = s.form_id
WHERE s.kind = 'form' AND contact_id IS NOT NULL
