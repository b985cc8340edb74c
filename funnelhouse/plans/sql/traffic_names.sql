-- What each kind of traffic is called as a lead source and in the marketing team's buckets.
SELECT traffic, lower(traffic) AS lowered, source_name, bucket
FROM (VALUES ('Paid Social', 'Paid Social', 'Meta Paid'),
             ('Organic Search', 'Organic Search', 'Organic / SEO'),
             ('Referral', 'Referral', 'Referral'),
             ('Social media', 'Social media', 'Social Media'),
             ('Direct', 'Direct', 'Direct'),
             ('Direct traffic', 'Direct', 'Direct')) AS names(traffic, source_name, bucket)
