"""Column expressions for text parsing, numeric validation, UTC dates and NumPy interop."""
