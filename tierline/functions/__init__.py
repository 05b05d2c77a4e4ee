"""Column expressions shared by the operators (casts, text keys, geometry)."""
