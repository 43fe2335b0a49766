"""Rule-based quality filtering: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    flatten,
    get,
    length,
    lit,
    ltrim,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.columns import WHITE_SPACE, WORD, let, whole_text, with_struct_fields


class Rule(NamedTuple):
    """Bounds, both inclusive, on a count of a text, or on that count for every 100 of the count ``per``.

    Bounds are compared without dividing, so a ratio of 0 to 0 passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        """Whether a struct of counts lies outside the bounds."""
        value, unit = (
            (100 * counts[self.count], counts[self.per])
            if self.per
            else (counts[self.count], 1)
        )
        too_low = lit(False) if self.least is None else value < self.least * unit
        too_high = lit(False) if self.most is None else value > self.most * unit
        return too_low | too_high


TOO_SHORT = Rule("too_short", "n_words", least=50)
REPEATED_PHRASES = Rule("repeated_phrases", "n_repeat_words", per="n_words", most=50)
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("word_length", "word_chars", per="n_words", least=300, most=1000),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("few_stop_words", "n_stop_words", per="n_words", least=3),
    Rule("few_letters", "n_letterless_words", per="n_words", most=30),
    Rule("shouting", "n_shouts", per="n_words", most=10),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", most=60),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=90),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=30),
)

# The commonest function words of English, French, German and Spanish, a language to a line.
STOP_WORDS = frozenset("""
    the of and to a in is that for it was on as with be by are this at from have not or
    de la le et les des en un du une que pour est par dans qui pas sur au avec il ne
    der die und in den von das zu mit sich des auf für ist nicht im dem eine ein als auch
    de la que el en y los del se las por un su con no una para es al lo como
    """.split())

_SYMBOL = r"[#*$%&|<>]"
_BULLETS = ("- ", "* ", "• ", "· ", "‣ ", "◦ ")
_WINDOW = 3


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs more than once. Windows compare by 64-bit hash."""

    def beside_a_twin(in_order: Column) -> Column:
        def key_at(place: Column) -> Column:
            return get(in_order, place)["key"]

        return F.filter(
            in_order,
            lambda one, i: (one["key"] == key_at(i - 1))
            | (one["key"] == key_at(i + 1)),
        )

    def covered(windows: Column) -> Column:
        in_order = sort_array(
            transform(windows, lambda key, at: struct(key.alias("key"), at.alias("at")))
        )
        repeated = let(in_order, beside_a_twin)
        places = flatten(
            transform(
                repeated, lambda one: sequence(one["at"], one["at"] + _WINDOW - 1)
            )
        )
        return when(
            size(array_distinct(windows)) < size(windows), size(array_distinct(places))
        )

    starts = sequence(lit(0), size(words) - _WINDOW)
    windows = transform(
        starts, lambda at: xxhash64(*(words[at + step] for step in range(_WINDOW)))
    )
    return coalesce(when(size(words) > _WINDOW, let(windows, covered)), lit(0))


def _compute_text_stats(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {
            form
            for word in stop_words
            for form in (word, word.capitalize(), word.upper())
        }
    )

    def trimmed(line: Column) -> Column:
        return btrim(line, lit(WHITE_SPACE))

    def lacks_letters(word: Column) -> Column:
        # Most words start with a to z, which spares them the pattern.
        return ~((word >= "a") & (word < "{")) & ~word.rlike(r"\p{L}")

    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
        "n_letterless_words": size(F.filter(words, lacks_letters)),
        "n_shouts": when(text.contains("!!"), regexp_count(text, lit("!!+"))).otherwise(
            0
        ),
        "n_lines": size(lines),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: substring(ltrim(line), 1, 2).isin(*_BULLETS))
        ),
        "n_ellipsis_lines": size(
            F.filter(
                transform(lines, trimmed),
                lambda line: line.endswith("...") | line.endswith("…"),
            )
        ),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def with_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each text's counts, the names of its ``failed_rules``, and ``kept``: whether it fails none.

    Words are parted by ASCII white space, and lines by line feeds; only lines with a word count.

    - ``n_words``, ``word_chars``: the words and the code points in them.
    - ``n_symbols``, ``n_shouts``: the characters among ``#*$%&|<>``, and the runs of two or more ``!``.
    - ``n_repeat_words``: words in three-word windows that occur twice or more, the first time included.
    - ``n_stop_words``, ``n_letterless_words``: words among ``stop_words``, and words without any letter.
    - ``n_lines``, ``n_dup_lines``, ``n_bullet_lines``, ``n_ellipsis_lines``: all lines, those equal to an
      earlier one, those that start with a bullet, and those that trail off.

    A null or empty text has counts of 0 and is too short. Rows are judged alone, without a shuffle or Python.
    """

    def verdict(counts: Column) -> Column:
        names = array(*(when(rule.broken(counts), rule.name) for rule in rules)).cast(
            "array<string>"
        )
        failed = array_compact(names)
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    def counted(text: Column) -> Column:
        words = regexp_extract_all(text, lit(WORD), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            words,
            lambda words: let(
                lines, lambda lines: _compute_text_stats(text, words, lines, stop_words)
            ),
        )

    return with_struct_fields(docs, let(let(whole_text(), counted), verdict))
