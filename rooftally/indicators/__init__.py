"""The fourteen dashboard indicators: row filters, columns, merge strategies and sort order."""
