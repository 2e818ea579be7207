"""Generic, schema-agnostic DataFrame operators used by the warehouse jobs."""
