-- The consultant of each listed calendar or user.
SELECT *
FROM (SELECT unnest(member_ids) AS member_id, id AS consultant_id, office, is_paid
      FROM crm_catalog WHERE kind = 'consultant')
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY consultant_id) = 1
