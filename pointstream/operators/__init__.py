"""Point operators: filters, shapes, windows, monitoring, series state, forest, user code."""
