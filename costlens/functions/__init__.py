"""Column-level helpers shared by the operators: money, calendar, parsing, text."""
