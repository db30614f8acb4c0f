"""jobs of martforge."""
