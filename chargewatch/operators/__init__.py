"""Pure DataFrame steps of the billing audit."""
