"""A lenient HTML tokenizer that runs in linear time on any input."""

import re
from collections.abc import Iterator
from html import unescape

TEXT = "text"
OPEN = "open"
CLOSE = "close"
RAW = "raw"

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)

# Void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN_RE = re.compile(
    rf"""
      ((?:[^<]++|<(?![a-z/!?]))++)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\2(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?
    | <!--.*?(?:-->|\Z)
    | <[^>]*+>?
    """,
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield (kind, tag, data) tokens, skipping comments and declarations.

    ``data`` is a TEXT token's text, an OPEN token's attributes, or the content of a RAW element such as a script.
    """
    for match in _TOKEN_RE.finditer(html):
        text, raw_tag, content, slash, tag, attribute_text = match.groups()
        if text:
            yield TEXT, "", text
        elif tag:
            yield CLOSE if slash else OPEN, tag.lower(), attribute_text
        elif raw_tag:
            yield RAW, raw_tag.lower(), content


def parse_attributes(attribute_text: str) -> dict[str, str]:
    """Return decoded attribute values keyed by lowercase name. For duplicate names, the first value is kept."""
    matches = reversed(_ATTRIBUTE_RE.findall(attribute_text))
    return {
        name.lower(): decoded(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def decoded(text: str) -> str:
    """Unescape character references. Overlong numeric references are treated as invalid, like any out of range."""
    return unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text)) if "&" in text else text


def block_text(pieces: list[str]) -> str:
    """Decode and concatenate a block's text fragments, collapsing and trimming whitespace."""
    return " ".join("".join(map(decoded, pieces)).split())
