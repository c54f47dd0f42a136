"""End-to-end pipelines that run the operators in a fixed order and write the
bronze, silver and gold tables."""
