"""Column expressions shared by the operators: rule tables, text, dates, amounts, rounding."""
