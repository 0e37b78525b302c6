"""Exact per-text statistics as column expressions, with no shuffle or Python UDF."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolake.llm.frames import WORD_PATTERN, let, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts, all 0 for null or empty text.

    - ``n_words``: words delimited by ASCII whitespace;
    - ``word_chars``: code points in those words;
    - ``n_symbols``: characters among ``#*$%&|<>``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_covered_words(_repeated_window_starts(words)),
        }
        return F.struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    return let(split_words(text), build_counts)


def _repeated_window_starts(words: Column) -> Column:
    """Return the sorted start positions of repeated word windows.

    Sorting by hash finds candidates cheaply; sorting those by their words rules out collisions.
    """

    def get_window(start: Column) -> list[Column]:
        return [
            F.get(words, start + offset if offset else start)
            for offset in range(REPEAT_WINDOW)
        ]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(start)).alias("words"), start.alias("start")
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    keys = F.transform(
        first_words,
        lambda _, i: F.shiftleft(F.hash(*get_window(i)).cast("long"), 32) + i,
    )
    candidates = _filter_to_duplicates(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_to_duplicates(
        F.transform(candidates, decode_key), lambda item: item["words"]
    )
    return F.sort_array(F.transform(duplicates, lambda item: item["start"]))


def _filter_to_duplicates(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. Items must sort by that key first."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key_fn(item).isin(
                key_fn(F.get(sorted_items, i - 1)), key_fn(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_sorted)


def _count_covered_words(starts: Column) -> Column:
    def sum_coverage(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(sorted_starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(sorted_starts, count_new_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    return let(starts, sum_coverage)
