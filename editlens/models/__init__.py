"""Models trained on the edit tables."""
