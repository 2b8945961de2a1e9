"""Sales call coverage, prescribing response and call log maintenance."""
