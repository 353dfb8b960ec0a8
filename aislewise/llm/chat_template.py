"""Chat template: typed content parts, a visitor that flattens them, and a parser for the formatted text.

A turn is rendered as `<|role|>user<|content|>What is in <|image_1|>?</s>`. Control tokens inside a role or text are
escaped with a backslash after their first character, as in `<\\/s>`. If there are already backslashes at that position,
one more is added, so escaping is always reversible.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

ROLE_MARK = "<|role|>"
CONTENT_MARK = "<|content|>"
END_MARK = "</s>"
TRAINED_ROLE = "assistant"

# These patterns match our own markers as well as the turn delimiters used by common tokenizers.
_AFTER_ANGLE = r"\\*(?:\||/?s>)"
_AFTER_BRACKET = r"\\*/?INST\]"
_NEEDS_ESCAPE = re.compile(rf"<(?={_AFTER_ANGLE})|\[(?={_AFTER_BRACKET})")
_ESCAPED = re.compile(rf"(<)\\(?={_AFTER_ANGLE})|(\[)\\(?={_AFTER_BRACKET})")


def escape(text: str) -> str:
    """Escape all control tokens in the text."""
    return _NEEDS_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`, restoring the original text."""
    return _ESCAPED.sub(r"\1\2", text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn in a formatted text. Placeholders are kept in the content."""
    for turn in formatted.split(END_MARK)[:-1]:
        role, _, content = turn.removeprefix(ROLE_MARK).partition(CONTENT_MARK)
        yield unescape(role), unescape(content)


@dataclass(frozen=True)
class MediaTokenCosts:
    """Model-specific settings for counting attachment tokens. The `default_*` fields apply when a size is unknown."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_side_pixels: int = 448
    default_seconds: float = 30
    default_pages: int = 1


@dataclass(frozen=True)
class TextPart:
    text: str

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class ImagePart:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class AudioPart:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class DocumentPart:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart


def parse_parts(rows: Iterable[dict | None]) -> Iterator[Part]:
    """Parse a turn's parts, merging adjacent text so that control tokens spanning several parts still get escaped.

    A part of unknown type is treated as a document if it has a `uri`, and as text otherwise.
    """
    for is_text, parts in groupby(
        map(_parse_part, filter(None, rows)), lambda part: isinstance(part, TextPart)
    ):
        yield from (
            [TextPart("".join(part.text for part in parts))] if is_text else parts
        )


def _parse_part(row: dict) -> Part:
    part_type, uri = row.get("type"), row.get("uri")
    if part_type == "image":
        return ImagePart(uri, row.get("width"), row.get("height"))
    if part_type == "audio":
        return AudioPart(uri, row.get("seconds"))
    if part_type == "document" or (part_type != "text" and uri):
        return DocumentPart(uri, row.get("pages"))
    return TextPart(row.get("text") or "")


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < math.inf else default


@dataclass
class Flattener:
    """Visitor that accumulates the text, loss spans and attachments of consecutive turns.

    `plain` holds the text fragments to tokenize; `fixed_tokens` is the token count for markers and attachments.
    """

    costs: MediaTokenCosts
    pieces: list[str] = field(default_factory=list)
    plain: list[str] = field(default_factory=list)
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    fixed_tokens: int = 0
    length: int = 0
    under_loss: bool = False

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        self.under_loss = role == TRAINED_ROLE
        self._write_mark(ROLE_MARK)
        self._write_text(role)
        self._write_mark(CONTENT_MARK)
        for part in parts:
            part.accept(self)
        self._write_mark(END_MARK)

    def visit_text(self, part: TextPart) -> None:
        start = self.length
        self._write_text(part.text)
        if self.under_loss and part.text:
            self.loss_spans.append({"start": start, "end": self.length})

    def visit_image(self, part: ImagePart) -> None:
        sides = [
            _size_or_default(side, self.costs.default_side_pixels)
            for side in (part.width, part.height)
        ]
        self._attach(
            "image",
            part.uri,
            math.prod(math.ceil(side / self.costs.patch_pixels) for side in sides),
        )

    def visit_audio(self, part: AudioPart) -> None:
        seconds = _size_or_default(part.seconds, self.costs.default_seconds)
        self._attach(
            "audio", part.uri, math.ceil(seconds * self.costs.tokens_per_second)
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document",
            part.uri,
            _size_or_default(part.pages, self.costs.default_pages)
            * self.costs.tokens_per_page,
        )

    def _attach(self, part_type: str, uri: str | None, tokens: int) -> None:
        start = self.length
        self._write_mark(f"<|{part_type}_{len(self.attachments) + 1}|>", tokens)
        self.attachments.append(
            {
                "type": part_type,
                "uri": uri,
                "start": start,
                "end": self.length,
                "n_tokens": tokens,
            }
        )

    def _write_text(self, text: str) -> None:
        self.plain.append(escape(text))
        self._write_mark(self.plain[-1], tokens=0)

    def _write_mark(self, piece: str, tokens: int = 1) -> None:
        self.pieces.append(piece)
        self.length += len(piece)
        self.fixed_tokens += tokens
