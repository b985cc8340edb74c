-- uses: page_records
SELECT feed, seq, record, record ->> 'id' AS id
FROM page_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY seq DESC, n DESC) = 1
