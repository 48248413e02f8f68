"""DataFrame operators composed from Spark SQL expressions."""
