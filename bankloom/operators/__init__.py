"""Domain-independent DataFrame operators. Columns and rules are passed as arguments."""
