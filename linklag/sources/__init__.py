"""Reading and writing tables: input scans, landed dumps, index pages, versioned store."""
