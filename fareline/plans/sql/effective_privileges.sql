-- One row per principal, live object and privilege, own and inherited grants expanded.
WITH closure AS (
{role_closure}
), active AS (
    SELECT * FROM grant_history WHERE revoked_at IS NULL
), holders AS (
    SELECT DISTINCT grantee_kind, grantee, grantee_kind AS holder_kind, grantee AS holder FROM active
    UNION
    SELECT grantee_kind, grantee, 'ROLE', role FROM closure
), priv AS (
    SELECT * FROM active WHERE NOT (privilege = 'USAGE' AND object_kind = 'ROLE')
), live AS (
    SELECT * FROM catalog_objects WHERE dropped_at IS NULL
), covered AS (
    SELECT grantee_kind AS hk, grantee AS h, object_name AS schema_name, object_kind, object_name, privilege
    FROM priv WHERE scope = 'ONE' AND object_kind = 'SCHEMA'
    UNION ALL
    SELECT p.grantee_kind, p.grantee, o.schema_name, o.object_kind, o.object_name, p.privilege
    FROM priv p JOIN live o
      ON p.scope = 'ONE' AND p.object_kind <> 'SCHEMA' AND o.schema_name = p.schema_name
     AND o.object_kind = p.object_kind AND o.object_name = p.object_name
    UNION ALL
    SELECT p.grantee_kind, p.grantee, o.schema_name, o.object_kind, o.object_name, p.privilege
    FROM priv p JOIN live o
      ON p.scope = 'ALL' AND o.schema_name = p.schema_name AND o.object_kind = p.object_kind
     AND o.created_at <= p.granted_at
    UNION ALL
    SELECT p.grantee_kind, p.grantee, o.schema_name, o.object_kind, o.object_name, p.privilege
    FROM priv p JOIN live o
      ON p.scope = 'FUTURE' AND o.schema_name = p.schema_name AND o.object_kind = p.object_kind
     AND o.created_at > p.granted_at
), all_map(kind, privilege) AS (
    VALUES ('TABLE', 'SELECT'), ('TABLE', 'INSERT'), ('TABLE', 'UPDATE'), ('TABLE', 'DELETE'),
           ('TABLE', 'TRUNCATE'), ('TABLE', 'REFERENCES'),
           ('DYNAMIC TABLE', 'SELECT'), ('DYNAMIC TABLE', 'MONITOR'), ('DYNAMIC TABLE', 'OPERATE'),
           ('VIEW', 'SELECT'), ('VIEW', 'REFERENCES'), ('SCHEMA', 'USAGE')
), expanded AS (
    SELECT c.hk, c.h, c.schema_name, c.object_kind, c.object_name, coalesce(m.privilege, c.privilege) AS privilege
    FROM covered c LEFT JOIN all_map m ON c.privilege = 'ALL' AND m.kind = c.object_kind
)
SELECT DISTINCT h.grantee_kind, h.grantee, e.schema_name, e.object_kind, e.object_name, e.privilege
FROM holders h JOIN expanded e ON e.hk = h.holder_kind AND e.h = h.holder
