"""Table operators: layers, reports, analytics, quality checks and models."""
