"""Writers for tables, text files and downloads. All are safe to rerun after an interruption."""
