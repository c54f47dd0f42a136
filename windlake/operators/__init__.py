"""DataFrame-to-DataFrame operators: routing, rollups, gold joins, reports,
table merges and seed-table generation."""
