"""Delay models: inputs, encoding, training, scoring, metrics and explanations."""
