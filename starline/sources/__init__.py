"""Reading input tables and landing files, and storing the star's tables."""
