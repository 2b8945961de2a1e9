"""Reusable DataFrame transformations. Areas are handled as column values, never looped over."""
