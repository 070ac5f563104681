"""Native column expressions that accept columns or column names and run entirely in the JVM."""
