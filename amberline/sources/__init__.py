"""Schema definitions, readers, and storage for job output."""
