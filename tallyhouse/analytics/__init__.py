"""Dashboard and model feature tables derived from election results and indicators."""
