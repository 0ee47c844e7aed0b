"""Transducers that deobfuscate identifiers while tracking each character's source offset.

A transducer scans a text from left to right and yields ``(start, end, replacement)`` edits.
``EditedText`` applies them and maps output offsets back to input offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

Edit = tuple[int, int, str]

# Maps Cyrillic and Greek letters, and other symbols, to the ASCII characters they resemble.
HOMOGLYPH_MAP = {
    **dict(zip("авекмнорстухѕіјһԁԛԝ", "abekmhopctyxsijhdqw", strict=True)),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ", strict=True)),
    **dict(zip("αεικνορτυχ", "aeikvoptux", strict=True)),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True)),
    **dict(zip("ıɡ。｡−", "ig..-", strict=True)),
}
# The names of the digits 0 to 9 in English, French, German and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine".split(),
    "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
)
# Common top-level domains, used to distinguish an email address from prose after a bare "at".
TOP_LEVEL_DOMAINS = (
    "app biz com dev edu example gov info int mil name net org test "
    "ai ar at au be br ca ch cl cn co cz de dk es eu fi fr gr hk hu id ie il in io it jp kr me mx "
    "nl no nz pl pt ro ru se sg tr tv tw ua uk us vn za"
).split()
# Words after which "dot" is a noun, as in "look at the dot on the map".
DETERMINERS = (
    "a another any each every her his its my one our that the their this your".split()
)

_BRACKETED = re.compile(r"[\[({<] ?(at|@|dot|\.) ?[\])}>] ?", re.IGNORECASE)
_SPELLED_DOT = re.compile(r"([ _-])(?<=[^\W_].)(?:dot|DOT|Dot)\1(?=[^\W_])")
_ANY_DOT = r"\.| dot |_dot_| ?[\[({<] ?(?:dot|\.) ?[\])}>] ?"
_MARKED_AT = r"@| ?[\[({<] ?(?:at|@) ?[\])}>] ?"
_LABELS = rf"(?:[A-Za-z0-9-]{{1,63}}+(?i:{_ANY_DOT})){{1,8}}"
_DOMAIN_END = r"(?![\w@-]|\.\w)"
_SPELLED_AT = re.compile(
    rf"([ _-])(at|AT|At|@)\1(?=({_LABELS}(?i:[a-z]{{2,63}}+)){_DOMAIN_END})"
)
_COMMON_DOMAIN = re.compile(
    rf"{_LABELS}(?i:{'|'.join(TOP_LEVEL_DOMAINS)}){_DOMAIN_END}"
)
_OBFUSCATED_DOT = re.compile(r"[ _\[({<]")
_MAILBOX_AND_AT = re.compile(
    rf"((?>{_ANY_DOT}|[a-z0-9_%+-]){{1,64}}?)(?:({_MARKED_AT})|[ _-](?:at|@)[ _-]){_LABELS}\w",
    re.IGNORECASE,
)
_MAILBOX_END = re.compile(r"[A-Za-z][._+0-9-][A-Za-z0-9._+-]*(?<=[A-Za-z0-9])$")
_NAMES = sorted({name for names in DIGIT_NAMES for name in names})
_NUMERAL = rf"(?:[0-9]++|(?:{'|'.join(_NAMES)})\b)"
_NUMERALS = re.compile(rf"\b(?:plus ?)?{_NUMERAL}(?:[ ,.()-]{{1,3}}{_NUMERAL}){{2,}}+")
_NOUN_OR_NUMBER = re.compile(
    rf"(?:{'|'.join(DETERMINERS)}) dot [a-z]+"
    rf"|(?:(?:{'|'.join(_NAMES)})(?: dot |$))+"
    rf"|(?:{_NUMERAL}(?:{_ANY_DOT})){{3}}{_NUMERAL}",
    re.IGNORECASE,
)
_WORD_AND_SEPARATOR = re.compile(r"([^\W\d_]+)([ ,-]*)")


class EditedText:
    """A text with edits applied, and a mapping back to the source offsets."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._starts, self._edits = [], []
        parts, source_offset, output_offset = [], 0, 0
        for start, end, replacement in edits:
            parts += (source[source_offset:start], replacement)
            output_offset += start - source_offset
            self._starts.append(output_offset)
            source_offset = end
            output_offset = output_offset + len(replacement)
            self._edits.append((start, end, output_offset))
        self.text = "".join((*parts, source[source_offset:])) if parts else source

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, offset):
        edit_index = bisect_right(self._starts, offset) - 1
        start, end, output_end = (
            self._edits[edit_index] if edit_index >= 0 else (0, 0, 0)
        )
        if offset < output_end:
            return start, end
        return end + offset - output_end, end + offset - output_end + 1


def homoglyphs(text: str) -> Iterator[Edit]:
    """Convert homoglyphs, full-width and styled characters to ASCII; remove invisible ones."""
    confusables = (
        ""
        if text.isascii()
        else "".join(char for char in set(text) if _normalise_character(char) != char)
    )
    if confusables:
        for match in re.finditer(f"[{confusables}]", text):
            yield *match.span(), _normalise_character(match[0])


def spelled_at(text: str) -> Iterator[Edit]:
    """Replace a bare "at" before a domain with "@".

    "Find us at example.com" is prose, so a second signal is required: an uppercase "AT", an
    obfuscated dot, or a preceding word that looks like an email local part. With an obfuscated dot,
    any alphabetic top-level domain is accepted. Text that could still be prose, such as
    "at setup.py" or "at the dot on", must end in one of ``TOP_LEVEL_DOMAINS``.
    """
    for match in _SPELLED_AT.finditer(text):
        if _has_common_domain(match) or (
            _has_obfuscated_domain(match) and not _precedes_email_address(match)
        ):
            yield *match.span(), "@"


def bracketed_marks(text: str) -> Iterator[Edit]:
    """Replace tokens like "[at]", " (dot) " and "[.]" with "@" or ".", dropping adjacent spaces."""
    end = 0
    for match in _BRACKETED.finditer(text):
        start = match.start()
        if start > end and text[start - 1] == " ":
            start -= 1
        end = match.end()
        yield start, end, "@" if match[1].lower() in ("at", "@") else "."


def spelled_dots(text: str) -> Iterator[Edit]:
    """Replace a bare "dot" between two words or numbers with "."."""
    for match in _SPELLED_DOT.finditer(text):
        yield *match.span(), "."


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert digit names to digits and "plus" to "+" in runs of three or more numerals.

    Each run is parsed in the language with the most matching words, and separators between adjacent
    digit names are removed.
    """
    lowered = text.replace(
        "İ", "I"
    ).lower()  # the only letter that is longer in lowercase
    for run in _NUMERALS.finditer(lowered):
        words = list(_WORD_AND_SEPARATOR.finditer(lowered, *run.span()))
        if [word[1] for word in words] == ["un"]:  # an article next to a plain number
            continue
        digit_names = max(
            DIGIT_NAMES, key=lambda names: sum(word[1] in names for word in words)
        )
        digit_starts = {word.start() for word in words if word[1] in digit_names}
        for word in words:
            if word[1] == "plus":
                yield *word.span(), "+"
            elif word[1] in digit_names:
                yield *word.span(1), str(digit_names.index(word[1]))
                if word.end() in digit_starts:
                    yield *word.span(2), ""


TRANSDUCERS = (homoglyphs, spelled_at, bracketed_marks, spelled_dots, spelled_digits)


class DeobfuscatedText:
    """A text with all ``TRANSDUCERS`` applied in order."""

    def __init__(self, source: str):
        self.text, self._rewrites = source, []
        for transducer in TRANSDUCERS:
            self._rewrites.append(EditedText(self.text, transducer(self.text)))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the original source."""
        for rewrite in reversed(self._rewrites):
            start, end = rewrite.source_span(start, end)
        return start, end


def _has_common_domain(at_match):
    """Check for a common top-level domain after the matched "at", plus a second address signal."""
    text, start = at_match.string, at_match.start()
    domain = _COMMON_DOMAIN.match(text, at_match.end())
    return domain and (
        at_match[2] in ("AT", "@")
        or _OBFUSCATED_DOT.search(domain[0])
        or _MAILBOX_END.search(text, max(0, start - 64), start)
    )


def _has_obfuscated_domain(at_match):
    return _OBFUSCATED_DOT.search(at_match[3]) and not _NOUN_OR_NUMBER.fullmatch(
        at_match[3]
    )


def _precedes_email_address(at_match):
    """Whether a whole address follows this "at", as in "me at jo dot lind at example dot com"."""
    mailbox = _MAILBOX_AND_AT.match(at_match.string, at_match.end())
    if not mailbox:
        return False
    next_at = _SPELLED_AT.match(at_match.string, mailbox.end(1))
    return mailbox[2] or (
        next_at and (_has_common_domain(next_at) or _has_obfuscated_domain(next_at))
    )


@cache
def _normalise_character(char):
    category = unicodedata.category(char)
    normalised = unicodedata.normalize("NFKC", char)
    if category == "Nd":
        return str(unicodedata.decimal(char))
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    return HOMOGLYPH_MAP.get(char, normalised if normalised.isascii() else char)
