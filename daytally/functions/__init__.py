"""Column expressions for dates, JSON, message text, ratios and markup."""
