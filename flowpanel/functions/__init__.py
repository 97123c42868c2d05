"""Column expressions: number parsing, missing tokens, year extraction,
membership flags, labels, guarded ratios and logs, rounding."""
