"""Column expression helpers that take and return columns and run entirely in the JVM."""
