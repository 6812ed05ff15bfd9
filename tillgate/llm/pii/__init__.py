"""PII detection and redaction in pure Spark SQL: regexes generate candidate spans and boosted trees classify them."""
