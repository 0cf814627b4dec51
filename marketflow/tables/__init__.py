"""Load logic for staging, star schema, warehouse and schema-evolving tables."""
