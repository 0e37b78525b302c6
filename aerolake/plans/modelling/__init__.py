"""Jobs that train, evaluate, explain and apply the delay models."""
