"""Column expressions shared by the reports: action kinds, list tokens, UTC time parts, formatting."""
