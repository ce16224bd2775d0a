"""DataFrame operators: rollups, quality checks, masking, access review and
data diagnostics."""
