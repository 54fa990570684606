"""Column expressions shared by the operators (pure Column -> Column helpers)."""
