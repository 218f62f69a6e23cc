"""Ball-by-ball cricket data loading, checking and reporting on Spark."""
