"""Ready-made batch jobs and named queries."""
