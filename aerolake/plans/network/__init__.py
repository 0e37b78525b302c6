"""Route network and disruption propagation analysis."""
