"""City service requests: load daily extracts into a star schema and build reports from it."""
