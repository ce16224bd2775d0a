-- Principals holding more than read access on gold objects.
WITH privs AS (
{effective_privileges}
)
SELECT grantee_kind, grantee, object_kind, object_name, list_sort(list(DISTINCT privilege)) AS privileges
FROM privs
WHERE schema_name = 'GOLD' AND object_kind <> 'SCHEMA'
  AND privilege NOT IN ('SELECT', 'REFERENCES', 'MONITOR', 'USAGE')
GROUP BY 1, 2, 3, 4
