"""The bonus scheme's business rules as DataFrame transformations. None of them writes a table."""
