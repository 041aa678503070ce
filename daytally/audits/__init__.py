"""Read-only audits of the feed, the raw log and consistency between layers."""
