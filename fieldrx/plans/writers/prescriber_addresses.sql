-- The plan's address for planned prescribers and the vendor's for the others.
SELECT rel_id, address, city, state, zip, true AS in_call_plan
FROM call_plan SEMI JOIN prescribers USING (rel_id)
UNION ALL
SELECT rel_id, address1, city, state, zip, false
FROM prescribers ANTI JOIN call_plan USING (rel_id)
