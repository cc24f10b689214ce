"""Column expressions: lenient number parsing, exact rounding, tag splitting and UTC time."""
