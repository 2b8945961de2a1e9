-- The valid updates of the change feed, each once.
SELECT DISTINCT * FROM prescriber_updates
WHERE effective_date IS NOT NULL AND change_type IN ('upsert', 'delete')
