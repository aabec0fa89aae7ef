"""Column expressions. Nothing here shuffles data or triggers a Spark job."""
