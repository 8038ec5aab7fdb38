"""Column expressions: dates, counts, identifiers, tokenizer and token-list codec."""
