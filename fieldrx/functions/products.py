"""Predicates and labels for a prescription fact's ``product`` column. Codes must match exactly."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldrx.settings import Settings


def is_focus(settings: Settings) -> Column:
    return F.col("product") == settings.focus_product


def is_one_of(products: Iterable[str]) -> Column:
    return F.col("product").isin(*products)


def product_class(settings: Settings) -> Column:
    """Return the product's therapeutic class, or null if it is unclassified."""
    classes = settings.product_classes
    return F.coalesce(
        *(F.when(is_one_of(codes), name) for name, codes in classes.items())
    )
