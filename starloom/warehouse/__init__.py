"""The star schema model and the transformations that build dimensions and facts from sources."""
