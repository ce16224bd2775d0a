-- Periods in which each user could read each gold object. Between two moments at which a
-- grant or an object changes nothing changes, so access is worked out once per moment.
WITH RECURSIVE moments AS (
    SELECT granted_at AS moment FROM grant_history
    UNION SELECT revoked_at FROM grant_history WHERE revoked_at IS NOT NULL
    UNION SELECT created_at FROM catalog_objects
    UNION SELECT dropped_at FROM catalog_objects WHERE dropped_at IS NOT NULL
), steps AS (
    SELECT moment, row_number() OVER (ORDER BY moment) AS i, lead(moment) OVER (ORDER BY moment) AS next_at FROM moments
), active AS (
    SELECT s.i, g.* FROM steps s JOIN grant_history g
      ON g.granted_at <= s.moment AND (g.revoked_at IS NULL OR g.revoked_at > s.moment)
), edges AS (
    SELECT DISTINCT i, grantee_kind, grantee, object_name AS role FROM active
    WHERE privilege = 'USAGE' AND object_kind = 'ROLE' AND object_name IS NOT NULL
), gives AS (
    SELECT DISTINCT a.i, a.grantee_kind, a.grantee, o.object_kind, o.object_name
    FROM active a
    JOIN steps s ON s.i = a.i
    JOIN catalog_objects o
      ON o.schema_name = 'GOLD' AND a.schema_name = 'GOLD' AND o.object_kind = a.object_kind
     AND o.created_at <= s.moment AND (o.dropped_at IS NULL OR o.dropped_at > s.moment)
     AND CASE a.scope WHEN 'ONE' THEN o.object_name = a.object_name AND a.object_kind <> 'SCHEMA'
                      WHEN 'ALL' THEN o.created_at <= a.granted_at
                      WHEN 'FUTURE' THEN o.created_at > a.granted_at END
    WHERE a.privilege = 'SELECT' OR (a.privilege = 'ALL' AND a.object_kind IN ('TABLE', 'DYNAMIC TABLE', 'VIEW'))
    UNION
    SELECT i, grantee_kind, grantee, object_kind, object_name FROM active
    WHERE object_kind = 'SCHEMA' AND scope = 'ONE' AND object_name = 'GOLD' AND privilege = 'SELECT'
), reads(i, grantee_kind, grantee, object_kind, object_name) AS (
    SELECT * FROM gives
    UNION
    SELECT r.i, e.grantee_kind, e.grantee, r.object_kind, r.object_name
    FROM reads r JOIN edges e ON r.grantee_kind = 'ROLE' AND e.i = r.i AND e.role = r.grantee
), runs AS (
    SELECT grantee, object_kind, object_name, i,
           i - row_number() OVER (PARTITION BY grantee, object_kind, object_name ORDER BY i) AS run
    FROM reads WHERE grantee_kind = 'USER'
)
SELECT grantee, object_kind, object_name, min(s.moment) AS readable_from,
       CASE WHEN count(s.next_at) = count(*) THEN max(s.next_at) END AS readable_to
FROM runs JOIN steps s USING (i)
GROUP BY grantee, object_kind, object_name, run
