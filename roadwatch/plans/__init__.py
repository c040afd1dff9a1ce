"""End-to-end compositions of the operators into the application's outputs."""
