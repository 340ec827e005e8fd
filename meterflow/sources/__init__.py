"""Sources: the raw drop listing, CSV exports and decoded workbook sheets."""
