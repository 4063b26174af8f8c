"""Writers for reports, exports and maintained tables."""
