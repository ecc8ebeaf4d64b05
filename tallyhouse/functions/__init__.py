"""Column expressions shared by the operators. All are built from native Spark functions."""
