"""Column expressions for turning raw text into typed values."""
