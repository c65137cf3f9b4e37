"""Bronze layer: raw source data stored unmodified, as strings, with audit columns."""
