"""Column expressions: text cleaning and number dialects, clock conversions, target and features, test-statistic tails."""
