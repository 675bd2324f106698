"""Data quality audits that report input problems and preview the effect of the cleaning rules."""
