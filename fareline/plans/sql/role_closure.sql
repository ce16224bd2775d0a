-- Roles each principal holds directly or through the hierarchy, with the fewest steps.
WITH RECURSIVE edges AS (
    SELECT DISTINCT grantee_kind, grantee, object_name AS role
    FROM grant_history
    WHERE privilege = 'USAGE' AND object_kind = 'ROLE' AND revoked_at IS NULL AND object_name IS NOT NULL
), walk(grantee_kind, grantee, role, depth) AS (
    SELECT grantee_kind, grantee, role, 1 FROM edges
    UNION
    SELECT w.grantee_kind, w.grantee, e.role, w.depth + 1
    FROM walk w JOIN edges e ON e.grantee_kind = 'ROLE' AND e.grantee = w.role
    WHERE w.depth < (SELECT count(*) FROM edges)
)
SELECT grantee_kind, grantee, role, CAST(min(depth) AS BIGINT) AS depth FROM walk GROUP BY 1, 2, 3
