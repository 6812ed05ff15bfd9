"""Detect license references, grants and quoted license text in documents."""
