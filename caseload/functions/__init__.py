"""Column expressions for the business rules shared by all jobs. They run inside the JVM."""
