"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, encoding and sharding.

The rest of the library does not depend on this package. Install its dependencies with the ``llm`` extra.
"""
