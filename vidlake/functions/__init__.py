"""Column expressions: parsing, time arithmetic, tag handling and validation rules."""
