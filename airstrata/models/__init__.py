"""Models trained on cleaned sensor readings."""
