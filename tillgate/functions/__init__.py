"""Column expressions for cleaning, validation, type conversion, file names, timestamps and CSV text."""
