"""Column expressions: parsers for the raw text and predicates for the reports."""
