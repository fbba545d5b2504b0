"""Column expressions for timezone-naive timestamps, months, sensor readings and log fields."""
