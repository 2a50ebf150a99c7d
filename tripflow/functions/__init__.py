"""Column expressions: built-in Spark functions only, no actions and no shuffles."""
