"""Reading and writing the school tables."""
