"""Market reports for head office. They are unmasked and not for distribution to the field."""
