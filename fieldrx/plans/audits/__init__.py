"""Pre-publication checks and control totals for reconciling reports."""
