-- Users who reach a masking-exempt role.
WITH closure AS (
{role_closure}
)
SELECT grantee, role AS exempt_role, depth
FROM closure
WHERE grantee_kind = 'USER' AND role IN ('MASKING_ADMIN', 'ACCOUNTADMIN')
