"""PII detection and redaction: patterns generate candidate spans, and gradient-boosted trees classify them."""
