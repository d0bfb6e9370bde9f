"""Column expressions that parse raw text into timestamps, numbers and fields."""
