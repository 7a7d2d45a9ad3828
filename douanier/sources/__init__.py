"""Reading source tables and run artifacts; replacing publication tables."""
