"""Generic DataFrame and table operators, which ``jobs`` applies to specific tables."""
