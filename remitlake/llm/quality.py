"""Rule-based quality filtering: remove non-prose lines, then apply document-level thresholds.

All rules are native row-level column expressions, so no shuffle or Python UDF is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitlake.llm.columns import let, text_or_empty, expand_struct

LINE_RULES = ("navigation", "boilerplate", "punctuation")

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 8

# Menu item separators, and lines that contain only a link caption.
_MENU_SEPARATOR = r"[|•·]| [>»›/] "
_LINK_CAPTION = (
    r"(?i)^\W*(home|menu|search|next|previous|(next|previous) page|read more|back to top|"
    r"skip to (main )?content|log ?(in|out)|sign ?(in|up)|contact us|about us)\W*$"
)
_MAX_MENU_ITEM_CHARS = 30

# Phrases from legal footers and site notices. Longer matching lines are assumed to be prose about the topic.
_BOILERPLATE = (
    r"(?i)all rights reserved|^\W*(copyright )?(©|\(c\)) ?\d{4}|privacy policy|cookie policy|"
    r"terms of (use|service)|uses? (of )?cookies|accept (all )?cookies|enable javascript|"
    r"javascript is disabled|lorem ipsum|subscribe to our newsletter|follow us on|click here"
)
_MAX_BOILERPLATE_CHARS = 200

_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]{0,3}(\s|$)|[。！？]"""
_NOISE = r"[!?#*$%&~^=]{2,}"
_CHARS_PER_NOISE = 40


def _first_failed_rule(line: Column) -> Column:
    """Return the name of the first rule a line fails, or null. Blank lines always pass."""
    length = F.length(line)

    def has_dense_matches(pattern: str, chars_per_match: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
            F.lit(2), length / chars_per_match
        )

    def is_short_match(pattern: str) -> Column:
        return (length <= _MAX_BOILERPLATE_CHARS) & line.rlike(pattern)

    return (
        F.when(~line.rlike(_WORD), None)
        .when(
            has_dense_matches(_MENU_SEPARATOR, _MAX_MENU_ITEM_CHARS)
            | is_short_match(_LINK_CAPTION),
            "navigation",
        )
        .when(is_short_match(_BOILERPLATE), "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END) | has_dense_matches(_NOISE, _CHARS_PER_NOISE),
            "punctuation",
        )
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _duplicate_key_offsets(keys: Column, starts: Column) -> Column:
    """Return the sorted ``starts`` whose corresponding key occurs more than once in ``keys``."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["key"].isin(
                *[F.get(sorted_entries, index + delta)["key"] for delta in (-1, 1)]
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    return let(
        F.sort_array(F.zip_with(keys, starts, _key_offset_struct)), select_duplicates
    )


def _key_offset_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _window_hashes(words: Column) -> Column:
    """Hash each eight-word sliding window by combining the hashes of its two halves."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for half in (1, 2, 4):

        def combine(left: Column, right: Column) -> Column:
            return F.shiftleft(left, 5 * half).bitwiseXOR(right)

        hashes = let(
            hashes,
            lambda prev: F.zip_with(
                prev, F.slice(prev, half + 1, F.size(prev)), combine
            ),
        )
    return F.slice(hashes, 1, F.size(words) - _WINDOW_WORDS + 1)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by eight-word windows (8-grams) that occur more than once."""

    def verify_duplicates(starts: Column) -> Column:
        windows = F.transform(
            starts, lambda start: F.concat_ws(" ", F.slice(words, start, _WINDOW_WORDS))
        )
        return _duplicate_key_offsets(windows, starts)

    def count_covered(starts: Column) -> Column:
        # Count only words not covered by the previous window; F.least ignores the null for the first window.
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        # Only materialize and compare the text of windows with matching hashes.
        candidates = _duplicate_key_offsets(
            hashes, F.sequence(F.lit(1), F.size(hashes))
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(
            let(let(candidates, verify_duplicates), count_covered)
        )

    return F.when(F.size(words) <= _WINDOW_WORDS, 0).otherwise(
        let(_window_hashes(words), count_from_hashes)
    )


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("bigint").alias("word_chars"),
        _count_repeated_words(words).cast("bigint").alias("n_repeat_words"),
    )


def _line_metrics(lines: Column) -> Column:
    def summarize(failed_rules: Column) -> Column:
        def count_failures(name: str) -> Column:
            return (
                F.size(F.filter(failed_rules, lambda rule: rule == name))
                .cast("bigint")
                .alias(f"n_{name}_lines")
            )

        def count_chars(selected_lines: Column) -> Column:
            return F.length(F.concat_ws("", selected_lines))

        non_blank = F.filter(lines, lambda line: line.rlike(_WORD))
        removed = F.filter(lines, lambda _, index: failed_rules[index].isNotNull())
        return F.struct(
            let(non_blank, _count_duplicates).cast("bigint").alias("n_dup_lines"),
            *map(count_failures, LINE_RULES),
            (count_chars(removed) / F.greatest(count_chars(non_blank), F.lit(1))).alias(
                "lost_share"
            ),
            F.concat_ws(
                "\n", F.filter(lines, lambda _, index: failed_rules[index].isNull())
            ).alias("clean_text"),
        )

    return let(F.transform(lines, _first_failed_rule), summarize)


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_loss: float = 0.3,
) -> DataFrame:
    """Add quality metrics, cleaned text and pass/fail flags to ``docs``.

    A line is classified by the first rule it fails: *navigation* (short items between separators, or a
    link caption), *boilerplate* (a short legal or site notice), or *punctuation* (no sentence
    terminator, or frequent runs such as ``!!`` and ``###``). The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, computed on
      the original text. Words are split on ASCII whitespace.
    - ``base_failed``: fewer than ``min_words``, or more than ``max_repeat_percent`` repeated words.
    - ``kept``: not ``base_failed``, and ``lost_share`` is at most ``max_loss``.
    - ``n_<rule>_lines`` (failures per rule), ``lost_share`` (the fraction of characters in non-blank
      lines that was removed) and ``clean_text`` (the remaining lines, unchanged).

    Null or empty text has all-zero metrics and is not kept.
    """
    text = text_or_empty()

    def apply_thresholds(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        too_repetitive = (
            100 * words["n_repeat_words"] > max_repeat_percent * words["n_words"]
        )
        base_failed = (words["n_words"] < min_words) | too_repetitive
        cleaning_fields = [
            *(f"n_{name}_lines" for name in LINE_RULES),
            "lost_share",
            "clean_text",
        ]
        return F.struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint").alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lines["lost_share"] <= max_loss)).alias("kept"),
            *[lines[name].alias(name) for name in cleaning_fields],
        )

    text_metrics = F.struct(
        let(F.regexp_extract_all(text, F.lit(_WORD), 0), _word_metrics).alias("words"),
        let(F.split(text, "\n"), _line_metrics).alias("lines"),
    )
    return expand_struct(docs, let(text_metrics, apply_thresholds))


def drop_low_quality(docs: DataFrame, **thresholds: float) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with their original columns and cleaned ``text``."""
    evaluated = evaluate_quality(
        docs.select(F.struct("*").alias("document"), "text"), **thresholds
    )
    cleaned = F.col("document").withField("text", F.col("clean_text"))
    return (
        evaluated.filter("kept").select(cleaned.alias("document")).select("document.*")
    )
