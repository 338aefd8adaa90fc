"""Generic, schema-agnostic DataFrame transformations."""
