"""Letter counting and detection by Unicode script."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, length, regexp_replace, when

# Unicode names of widely used modern scripts.
SCRIPTS = (
    "Arabic",
    "Armenian",
    "Bengali",
    "Cyrillic",
    "Devanagari",
    "Ethiopic",
    "Georgian",
    "Greek",
    "Gujarati",
    "Gurmukhi",
    "Han",
    "Hangul",
    "Hebrew",
    "Hiragana",
    "Kannada",
    "Katakana",
    "Khmer",
    "Lao",
    "Latin",
    "Malayalam",
    "Myanmar",
    "Oriya",
    "Sinhala",
    "Tamil",
    "Telugu",
    "Thaana",
    "Thai",
    "Tibetan",
)


def count_letters(text: Column, scripts: Iterable[str] | None = None) -> Column:
    """Count the letters in ``text``, optionally restricted to ``scripts``."""
    letter_pattern = (
        r"\p{L}"
        if scripts is None
        else rf"[\p{{L}}&&[{''.join(map(_script_pattern, scripts))}]]"
    )
    return length(text) - length(regexp_replace(text, f"{letter_pattern}++", ""))


def detect_scripts(text: Column) -> Column:
    """Return the names of the ``SCRIPTS`` that occur in ``text``."""
    return array_compact(
        array(
            *(when(text.rlike(_script_pattern(script)), script) for script in SCRIPTS)
        )
    )


def _script_pattern(script: str) -> str:
    return rf"\p{{script={script}}}"
