"""Column expressions: text cleaning, money and rate labels, code levels."""
