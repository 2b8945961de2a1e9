"""Entity resolution for prescriber master records."""
