"""functions of martforge."""
