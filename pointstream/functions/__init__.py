"""Column expressions shared by the operators: namespaces, time, thresholds, JSON, text."""
