"""Column expressions: calendar keys, traffic measures, labels and text parsing."""
