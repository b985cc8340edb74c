-- uses: landed_crm_rows, crm_feed_names
WITH records AS (
    SELECT feed, id,
           max(seq) FILTER (pulled_at < TIMESTAMPTZ '2026-08-03 00:00:00+00') AS stored,
           max(seq) FILTER (pulled_at >= TIMESTAMPTZ '2026-08-03 00:00:00+00') AS batch
    FROM landed_crm_rows WHERE id IS NOT NULL GROUP BY feed, id
)
SELECT feed, count(stored) AS rows_before, count(batch) FILTER (stored IS NULL) AS inserted,
       count(*) FILTER (batch > stored) AS replaced, rows_before - replaced AS kept,
       count(id) AS rows_after
FROM crm_feed_names LEFT JOIN records USING (feed)
GROUP BY feed
