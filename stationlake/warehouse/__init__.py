"""Table definitions and loader for the bronze and silver layers."""
