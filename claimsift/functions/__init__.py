"""Column expressions shared across the library. None of them triggers a Spark job."""
