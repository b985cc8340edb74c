-- uses: load_payments
SELECT *, coalesce(amount - amount_refunded, 0) AS net,
       (created_at AT TIME ZONE 'UTC')::DATE AS paid_utc,
       (created_at AT TIME ZONE 'UTC' + INTERVAL 10 HOUR)::DATE AS paid_local
FROM load_payments
WHERE lower(status) = 'succeeded'
