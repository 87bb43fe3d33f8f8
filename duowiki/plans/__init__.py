"""The corpus of one input folder, whole jobs that save tables, and one entry point per query."""
