"""Column expressions: tokenizers, line formats and dates. Nothing here starts a job."""
