"""End-to-end jobs composed from the operators: per-source crawls, catalog loads and reports."""
