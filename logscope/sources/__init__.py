"""Data sources and sinks: input folders and the tables maintained by the jobs."""
