"""Column expressions built from Spark built-ins; they stay inside codegen."""
