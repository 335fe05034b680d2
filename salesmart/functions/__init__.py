"""Column expressions: money measures, label cleaning and report text formats."""
