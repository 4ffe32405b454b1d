"""End-to-end plans: extraction, migration, reports, diagnostics and per-query jobs."""
