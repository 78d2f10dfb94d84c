"""Column expressions for text cleaning, stemming and parsing strings into typed values."""
