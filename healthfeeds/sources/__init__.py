"""Readers for partner files, exports and landing tables. Schemas are declared, never inferred."""
