"""Column expressions and column naming rules. Nothing in this package triggers a Spark job."""
