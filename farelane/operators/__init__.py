"""DataFrame operators: quality rules, enrichment, the star schema and analytics."""
