"""Column functions: text, numbers, JSON and micro-batch identity."""
