"""streaming of martforge."""
