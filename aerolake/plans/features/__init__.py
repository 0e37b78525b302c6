"""Pre-departure flight features used as model inputs."""
