"""Column expressions: text cleaning, lenient parsing, rates and similarity."""
