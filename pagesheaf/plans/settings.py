"""Load the whitelist, taxonomy and function words from the input tables, falling back to built-in defaults."""

import logging
from collections.abc import Sequence
from typing import TypeVar

from pagesheaf.defaults import LANGUAGES, MIN_CONTENT_LENGTH
from pagesheaf.operators.known_languages import KnownLanguages
from pagesheaf.operators.language import FunctionWords
from pagesheaf.operators.quality import QualityGate
from pagesheaf.operators.taxonomy import Taxonomy
from pagesheaf.operators.text_classifier import TextClassifier
from pagesheaf.operators.whitelist import Whitelist
from pagesheaf.schemas import FUNCTION_WORDS, KEYWORDS, TRUSTED_HOSTS
from pagesheaf.sources.tables import InputTables

log = logging.getLogger(__name__)

Setting = TypeVar("Setting", Whitelist, Taxonomy, FunctionWords)


def whitelist(tables: InputTables) -> Whitelist:
    """Load the host whitelist from the ``trusted_hosts`` table."""
    return _load(tables, TRUSTED_HOSTS, Whitelist)


def taxonomy(tables: InputTables) -> Taxonomy:
    """Load the categories and keywords from the ``category_keywords`` table."""
    return _load(tables, KEYWORDS, Taxonomy)


def function_words(tables: InputTables) -> FunctionWords:
    """Load the word lists from the ``function_words`` table."""
    return _load(tables, FUNCTION_WORDS, FunctionWords)


def build_quality_gate(
    tables: InputTables,
    language_model: str | None = None,
    languages: Sequence[str] = LANGUAGES,
    min_length: int = MIN_CONTENT_LENGTH,
    known_languages: Sequence[str] | None = None,
) -> QualityGate:
    """Build the quality gate for these tables. Language detection uses function words, or a saved model if given.

    If ``known_languages`` is set, text in any other language is also rejected. ``languages`` always count as known.
    """
    if language_model and known_languages is not None:
        raise ValueError(
            "Give either a language model or the known languages, not both"
        )
    detector = (
        TextClassifier.load(tables.spark, language_model)
        if language_model
        else function_words(tables)
    )
    if known_languages is not None:
        detector = KnownLanguages(detector, sorted({*known_languages, *languages}))
    return QualityGate(whitelist(tables), detector, min_length, tuple(languages))


def require_settings(tables: InputTables, *table_names: str) -> None:
    """Raise if a named settings table is missing. Jobs that delete or move rows must not fall back to defaults."""
    if missing := [name for name in table_names if name not in tables]:
        raise FileNotFoundError(f"The inputs lack the settings {', '.join(missing)}")


def _load(tables: InputTables, table_name: str, setting_cls: type[Setting]) -> Setting:
    if table_name in tables:
        return setting_cls(tables.read(table_name))
    log.warning("No table %s among the inputs; using the built-in one", table_name)
    return setting_cls.default(tables.spark)
