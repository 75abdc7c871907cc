"""Input sources: schemas, readers and row validation."""
