"""Column expressions. All use built-in Spark functions and run entirely in the JVM."""
