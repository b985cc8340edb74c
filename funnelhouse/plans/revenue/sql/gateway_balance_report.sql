-- uses: load_gateway_ledger, white_space
WITH entries AS (
    SELECT *, (created_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS local_day,
           regexp_replace(trim(coalesce(description, ''), spaces), '^REFUND FOR CHARGE \(', '', 'i')
               AS text,
           CASE WHEN regexp_matches(lower(text), '^$|auto-recharge|invoice|subscription|wallet')
                    THEN 'Other / CRM'
                WHEN contains(text, ' - ') THEN trim(split_part(text, ' - ', 1), spaces)
                ELSE 'Other' END AS payee
    FROM load_gateway_ledger, white_space
    WHERE (created_at AT TIME ZONE 'UTC')::DATE BETWEEN '2026-07-01' AND '2026-07-31'
)
SELECT local_day, payee,
       if(payee IN ('Other / CRM', 'Other'), '-', coalesce(
           (SELECT office FROM crm_catalog
            WHERE kind = 'consultant' AND match_text <> '' AND contains(lower(payee), match_text)
            ORDER BY id LIMIT 1), 'Sydney')) AS office,
       count(*) AS transactions, sum(gross)::DECIMAL(18, 2) AS gross,
       sum(fee)::DECIMAL(18, 2) AS fee, sum(net)::DECIMAL(18, 2) AS net
FROM entries
GROUP BY local_day, payee
