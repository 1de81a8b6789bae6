"""Column expressions shared by the operators; each returns a ``Column``."""
