"""Sources: the landing area, bronze tables and catalog tables."""
