"""Heuristics for detecting hidden and boilerplate HTML elements from their tags and attributes."""

import re

_NAME_ATTRIBUTE = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r"""=\s*+(?:"[^"]*+"|'[^']*+')""")
_HIDDEN = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Keywords that sites use to name the boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    """ad aside banner complementary consent contentinfo copyright disclaimer discussion masthead modal navbar
    navigation notice pagination popup promo recommended reply response share signup social subscribe widget""".split()
)
# Keywords distinctive enough to match as substrings of compound names, such as 'commentlist'.
_BOILERPLATE_STEMS = re.compile(
    r"^adsby|advert|breadcrumb|comment(?!a[rt][yo])|cookie|footer|menu$|nav$|newsletter|^related|sidebar|sponsor"
)
_FORM_CONTROLS = frozenset("button label select".split())


def extract_name_words(tag: str, attributes: str) -> set[str]:
    """Return the words in an element's class, id, role, itemprop and custom tag, lowercased and without a trailing s."""
    names = _NAME_ATTRIBUTE.findall(attributes) + ([tag] if "-" in tag else [])
    return {
        word.lower().removesuffix("s") for word in _NAME_WORD.findall(" ".join(names))
    }


def is_hidden(attributes: str) -> bool:
    """Return whether the element is hidden by an inline style or the ``hidden`` attribute."""
    return bool(
        _NOT_DISPLAYED.search(attributes) or _HIDDEN.search(_QUOTED.sub("", attributes))
    )


def is_boilerplate(tag: str, attributes: str) -> bool:
    """Return whether an element is hidden, is a form control, or has a name matching a boilerplate keyword."""
    words = extract_name_words(tag, attributes)
    # Articles have headers too, so "header" only counts together with "site".
    has_keyword = {"site", "header"} <= words or any(
        word in _BOILERPLATE_WORDS or _BOILERPLATE_STEMS.search(word) for word in words
    )
    return has_keyword or tag in _FORM_CONTROLS or is_hidden(attributes)
