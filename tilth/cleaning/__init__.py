"""Clean raw harvest reports and climate readings into the two silver tables."""
