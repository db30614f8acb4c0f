"""operators of martforge."""
