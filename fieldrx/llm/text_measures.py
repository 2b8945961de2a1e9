"""Per-document text metrics as column expressions. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3

_PLACE_BITS = 31


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    A named column is not enough, as the optimiser inlines its expression into filters and lambdas.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def word_chars(words: Column) -> Column:
    return F.length(F.concat_ws("", words))


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL))


def non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def duplicate_count(items: Column) -> Column:
    """Count the items that duplicate an earlier item."""
    return F.size(items) - F.size(F.array_distinct(items))


def repeated_word_count(words: Column) -> Column:
    """Count the words covered by an n-gram (n = ``WINDOW_WORDS``) that occurs more than once.

    Sorting makes equal n-grams adjacent, so the cost is O(m log m) for m words. Each n-gram's hash
    and position are packed into one integer, and neighbours are compared by lookup in ``words``.
    N-gram strings are built only on hash collisions. Bind ``words`` with ``let``, as it is
    referenced once per word.
    """

    def get_position(packed: Column) -> Column:
        return packed.bitwiseAND(2**_PLACE_BITS - 1).cast("int")

    def get_hash(packed: Column) -> Column:
        return F.shiftright(packed, _PLACE_BITS)

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(WINDOW_WORDS)]

    def pack_ngram(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(pos)), _PLACE_BITS) + pos

    def attach_text(packed: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(get_position(packed))).alias("words"),
            packed.alias("at"),
        )

    def find_repeats(candidates: Column) -> Column:
        def equals(packed: Column, other_index: Column) -> Column:
            pairs = zip(
                get_ngram(get_position(packed)),
                get_ngram(get_position(F.get(candidates, other_index))),
            )
            return reduce(
                Column.__and__, (left.eqNullSafe(right) for left, right in pairs)
            )

        adjacent_repeats = F.filter(
            candidates, lambda x, i: equals(x, i - 1) | equals(x, i + 1)
        )
        run_starts = F.filter(candidates, lambda x, i: ~equals(x, i - 1))
        collisions = F.transform(
            _items_with_duplicate_key(run_starts, get_hash), attach_text
        )
        collision_repeats = _items_with_duplicate_key(collisions, lambda x: x["words"])[
            "at"
        ]
        return F.sort_array(
            F.transform(F.concat(adjacent_repeats, collision_repeats), get_position)
        )

    def count_covered(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    count = let(
        let(
            _items_with_duplicate_key(F.transform(starts, pack_ngram), get_hash),
            find_repeats,
        ),
        count_covered,
    )
    return F.when(F.size(words) >= WINDOW_WORDS, count).otherwise(0)


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose ``key`` is duplicated. Items must sort primarily by that key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), keep_duplicates)
