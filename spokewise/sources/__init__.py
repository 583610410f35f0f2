"""Reading and writing the retail tables: delimited files, catalog tables, quarantined loads and
versioned merges."""
