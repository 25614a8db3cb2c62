"""Multi-stage pipelines over a storage root, where each stage reads the previous stage's output."""
