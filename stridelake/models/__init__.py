"""Models trained on the trusted and paired readings."""
