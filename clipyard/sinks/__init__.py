"""Sinks that write tables, manifests and audio to a job's output folder."""
