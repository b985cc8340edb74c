-- uses: new_contact_detail
SELECT source_class, region, visa_bucket, count(*) AS contacts FROM new_contact_detail GROUP BY ALL
