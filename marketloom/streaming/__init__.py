"""Structured Streaming jobs. Each takes a ``StreamRun`` and resumes from its checkpoint on restart."""
