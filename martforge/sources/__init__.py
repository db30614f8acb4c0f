"""sources of martforge."""
