"""Training-data operators: deduplication, filtering, redaction, tokenizing and packing of documents."""
