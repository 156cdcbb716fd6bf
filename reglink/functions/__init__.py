"""Column expressions shared by the operators: text, URLs, dates and validation rules."""
