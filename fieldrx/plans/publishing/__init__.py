"""Weekly jobs that publish reports as files and messages."""
