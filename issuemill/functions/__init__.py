"""Column expressions shared by all jobs. They use only built-in Spark functions and run entirely in the JVM."""
