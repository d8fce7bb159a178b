"""Column-level helpers: lookup and output keys, record encodings, schema checks."""
