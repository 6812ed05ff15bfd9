"""Structured Streaming jobs. Every job retains late-arriving rows and resumes from its checkpoint on restart."""
