"""Generic grouped operators: each takes a DataFrame and a list of group columns ``by``."""
