"""Column expressions shared by the jobs. All are built from Spark's own functions,
so they run inside whole-stage code generation with no Python worker."""
