"""Activity reports, maintenance and coverage for the primary-care sales force's call plan."""
