"""Column expressions shared by operators (pure Catalyst expressions, no UDFs)."""
