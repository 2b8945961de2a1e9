"""Targeting models. Each forecast is evaluated on the last quarter, held out from training."""
