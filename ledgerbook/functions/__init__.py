"""Column-level functions: text cleaning, calendar arithmetic and money."""
