-- uses: load_contacts
SELECT * FROM load_contacts WHERE lower(latest_source) IN ('paid social', 'social media')
