"""Statistical trip models that provide expected values for audits."""
