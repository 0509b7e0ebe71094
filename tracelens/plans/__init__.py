"""The trace analyses, each a DataFrame plan composed of the library operators."""
