"""Sources: the landing stage of CSV files and its two file formats."""
