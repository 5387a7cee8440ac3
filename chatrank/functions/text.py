"""Text and lookup expressions used when rendering boards, digests and cards.

Everything here is a built-in column expression, so rendering stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display languages with their own templates; everything else falls back to English.
DISPLAY_LANGUAGES = ("it", "en", "pt")

# Group categories are the letters a to m. A user may also pick one by its
# 1-based position in the menu, whose order is this:
CATEGORY_MENU_ORDER = ("g", "m", "d", "e", "j", "i", "k", "a", "h", "c", "b", "f", "l")

# Longest title shown in full; longer titles keep 27 characters plus '...'.
TITLE_MAX = 30

# Characters that would break chat markup, and their safe replacements:
# * becomes +, _ becomes -, brackets and parentheses become |, backtick becomes '.
MARKUP_FROM = "*_[]()`"
MARKUP_TO = "+-||||'"


def display_language(tag: Column) -> Column:
    """The part of a client language tag before the first '-' if it is a display language, else 'en'."""
    head = F.substring_index(tag, "-", 1)
    return F.when(head.isin(*DISPLAY_LANGUAGES), head).otherwise(F.lit("en"))


def template_language(lang: Column) -> Column:
    """A stored language when it has templates, else 'en' (NULL included)."""
    return F.when(lang.isin(*DISPLAY_LANGUAGES), lang).otherwise(F.lit("en"))


def shorten(text: Column, limit: int = TITLE_MAX) -> Column:
    """Texts longer than ``limit`` characters keep ``limit - 3`` and gain '...'."""
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit - 3), F.lit("..."))).otherwise(text)


def markup_safe(text: Column) -> Column:
    """Replace the markup characters * _ [ ] ( ) ` with harmless ones."""
    return F.translate(text, MARKUP_FROM, MARKUP_TO)


def safe_title(title: Column, group_id: Column) -> Column:
    """A shortened, markup-safe title, or the group id when the title is NULL."""
    return F.coalesce(markup_safe(shorten(title)), group_id.cast("string"))


def menu_category(choice: str | int | None) -> str | None:
    """The category letter of a parameter given as a letter or a menu position."""
    if choice is None:
        return None
    text = str(choice).strip()
    if text.isdigit():
        index = int(text)
        if 1 <= index <= len(CATEGORY_MENU_ORDER):
            return CATEGORY_MENU_ORDER[index - 1]
        raise ValueError(f"category position {index} is outside 1..{len(CATEGORY_MENU_ORDER)}")
    return text
