"""Data sources and sinks: schemas, file formats, temporary storage and persisted tables."""
