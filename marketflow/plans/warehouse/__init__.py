"""Market warehouse jobs: load fact and dimension tables, validate their constraints, and build reports."""
