"""Tokenize HTML into a flat sequence of tags and text runs. Any string is accepted as input."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Set
from typing import NamedTuple

# Text token kinds: regular prose, link text, and boilerplate such as menus and ads.
PROSE, LINK, FURNITURE = "#prose", "#link", "#furniture"

# HTML element categories: block-level, inline, void (no content), and raw text (content that is
# neither parsed as markup nor displayed).
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code del dfn em font i img ins kbd mark q s samp small span strong
    sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE)
    for name in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "template",
    )
}
_CLOSED_BY_SIBLING_TAGS = frozenset("p li dd dt td th tr option".split())

# Boilerplate elements, and the keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies
    consent notice popup modal newsletter subscribe signup login search share sharing social related
    recommended comment comments reply replies sidebar widget menu nav navbar navigation breadcrumb
    breadcrumbs pagination masthead footer contentinfo complementary""".split()
)
_MAIN_CONTENT_TAGS = frozenset(["article", "main"])
_CONTAINER_TAGS = frozenset(["div", "form", "section"])
# Classes such as "has-sidebar" describe the surrounding layout, not the element itself.
_LAYOUT_CLASS = re.compile(r"\b(?i:has|with|without|no)(?:[-_]|(?<=[a-z])[A-Z])\S+")
# A word boundary inside a camelCase name such as "cookieBanner".
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z]{2})")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and thousands would exceed the int parsing limit.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Token(NamedTuple):
    """A tag, with a ``kind`` such as ``p`` or ``/p``, or a ``text`` run of one of the three kinds.

    ``in_main`` is true if the page's markup places the token inside its main content.
    """

    kind: str
    text: str
    in_main: bool


class _Element(NamedTuple):
    name: str = ""
    text_kind: str = PROSE
    in_main: bool = False
    start: int = 0
    text_before: int = 0


def tokens(page: str) -> list[Token]:
    """Return the page's tokens in document order, with character references decoded.

    Comments, scripts, styles and tags inside boilerplate are omitted.

    Some sites wrap the whole page in a form, or in a container with a name like "content-sidebar".
    So if there is no headline or main content outside boilerplate, a container that holds a
    headline, a paragraph and most of the page's text is not itself treated as boilerplate.
    """
    page_tokens, container_sizes = _read(page, frozenset())
    if container_sizes and not any(
        not token.text and (token.in_main or token.kind == "h1")
        for token in page_tokens
    ):
        half_text_length = sum(len(token.text) for token in page_tokens) / 2
        page_tokens, _ = _read(
            page,
            {
                start
                for start, size in container_sizes.items()
                if size > half_text_length
            },
        )
    return page_tokens


def _read(page: str, wrapper_offsets: Set[int]) -> tuple[list[Token], dict[int, int]]:
    """Return the tokens and the text length of each candidate wrapper, keyed by start offset."""
    page_tokens = []
    container_sizes = {}
    last_opened_at = {"h1": -1, "p": -1}
    stack, depths, position, text_length = [_Element()], Counter(), 0, 0

    def close_innermost() -> str:
        name, text_kind, _, start, text_before = stack.pop()
        depths[name] -= 1
        if (
            text_kind == FURNITURE
            and name in _CONTAINER_TAGS
            and start < min(last_opened_at["h1"], last_opened_at["p"])
        ):
            container_sizes[start] = text_length - text_before
        return name

    while position < len(page):
        match = _MARKUP.search(page, position)
        current_element = stack[-1]
        if text := page[position : match.start() if match else None]:
            decoded = html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) or " "
            page_tokens.append(
                Token(current_element.text_kind, decoded, current_element.in_main)
            )
            text_length += len(decoded)
        if not match:
            break
        closing_slash, name, attributes = match.groups("")
        name, position = name.lower(), match.end()
        if name in _RAW_TEXT_END_PATTERNS and not closing_slash:
            position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        elif name:
            if depths[name] and (
                closing_slash
                or (name == current_element.name and name in _CLOSED_BY_SIBLING_TAGS)
            ):
                while close_innermost() != name:
                    pass
            parent = stack[-1]
            if not (
                closing_slash
                or name in _VOID_TAGS
                or attributes.endswith((" /", '"/', "'/"))
            ):
                classification = _classify_element(
                    name, attributes, parent, position in wrapper_offsets
                )
                stack.append(_Element(name, *classification, position, text_length))
                depths[name] += 1
                last_opened_at[name] = position
            if parent.text_kind != FURNITURE:
                kind = name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"
                page_tokens.append(Token(closing_slash + kind, "", parent.in_main))
    while stack:
        close_innermost()
    return page_tokens, container_sizes


def _classify_element(
    name: str, attributes: str, parent: _Element, is_wrapper: bool
) -> tuple[str, bool]:
    """Return the element's text kind and whether it is in the main content."""
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    if "main" in (name, attrs.get("role", "").lower()):
        return PROSE, True
    if parent.text_kind == FURNITURE or (
        not is_wrapper and _is_boilerplate(name, attrs, parent)
    ):
        text_kind = FURNITURE
    elif name == "a":
        text_kind = LINK
    else:
        text_kind = PROSE if name == "p" else parent.text_kind
    return text_kind, parent.in_main or name in _MAIN_CONTENT_TAGS


def _is_boilerplate(name: str, attrs: dict[str, str], parent: _Element) -> bool:
    """Return whether the element is boilerplate, based on its tag and attributes.

    A header inside the main content contains the headline, so it doesn't count as boilerplate.
    """
    if name in _BOILERPLATE_TAGS or (name == "header" and not parent.in_main):
        return True
    if not attrs or name in ("html", "body"):
        return False
    if "hidden" in attrs or "display:none" in attrs.get("style", "").lower().replace(
        " ", ""
    ):
        return True
    words = _split_name_words(
        " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    if name == "article":
        return "comment" in words
    return bool(words & _BOILERPLATE_NAMES) or (
        "header" in words and not parent.in_main
    )


def _split_name_words(names: str) -> set[str]:
    """Split names into lowercase words. "sideBar" gives "sidebar", "side" and "bar"."""
    names = _LAYOUT_CLASS.sub("", names)
    return set(
        re.findall(
            "[a-z0-9]+", f"{names} {_CAMEL_CASE_BOUNDARY.sub(' ', names)}".lower()
        )
    )
