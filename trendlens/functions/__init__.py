"""Column-expression builders: line parsers, tokenizer, number text and ranking reports."""
