"""Input table readers and atomic writers, so an interrupted job never leaves partial output."""
