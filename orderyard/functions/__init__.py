"""Column expressions that parse landed text into typed fields."""
