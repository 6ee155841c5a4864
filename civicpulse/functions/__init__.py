"""Column expressions: text cleaning, phrase tests, time parsing and exact rounding."""
