"""Column-expression builders: text cleaning, payload bits, time and geometry."""
