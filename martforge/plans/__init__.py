"""plans of martforge."""
