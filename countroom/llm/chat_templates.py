"""Render turns as a single training text with a loss mask, in a format that round-trips exactly."""

import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_NON_WORD_PATTERN = re.compile(r"\W")


@dataclass(frozen=True)
class Template:
    """A chat template that renders each turn as ``opening``, role, ``separator``, text, ``closing``.

    The *control strings* are ``opening``, ``closing`` and any ``reserved`` strings, stripped of
    surrounding whitespace. A control string inside a text is escaped with a backslash after its
    first character, so a tokenizer cannot match it as a special token. Backslashes are doubled. In
    roles, every character other than a letter, digit or underscore is prefixed with a backslash.
    """

    opening: str = "### "
    separator: str = ":\n"
    closing: str = "</turn>\n"
    reserved: Collection[str] = ()
    trained_roles: Collection[str] = ("assistant",)

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch(r"[^\w\\][^\\]*[^\w\\]", control) for control in self.controls
        ):
            raise ValueError(
                "A control string must begin and end in a sign, and lack backslashes."
            )
        if not re.match(r"[^\w\\]", self.separator):
            raise ValueError(
                "The separator must begin with a character that ends a role."
            )
        if any(
            self.closing.endswith(self.closing[:end])
            for end in range(1, len(self.closing))
        ):
            raise ValueError(
                "The closing must not end as it begins, or a text could run into it."
            )

    @property
    def controls(self) -> list[str]:
        """The control strings, which appear in formatted text only as turn delimiters."""
        return [
            control.strip() for control in (self.opening, self.closing, *self.reserved)
        ]

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and the ``(start, end)`` span of each trained role's text."""
        chunks, mask, offset = [], [], 0
        for role, text in turns:
            header = (
                self.opening + _NON_WORD_PATTERN.sub(r"\\\g<0>", role) + self.separator
            )
            body = self._needs_escape.sub(r"\g<0>\\", text)
            if role in self.trained_roles:
                mask.append((offset + len(header), offset + len(header) + len(body)))
            chunks += header, body, self.closing
            offset += len(header) + len(body) + len(self.closing)
        return "".join(chunks), mask

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the original turns from `render` output. Raise ``ValueError`` on malformed text."""
        offset = 0
        while offset < len(formatted):
            if not (header := self._head.match(formatted, offset)):
                raise ValueError(f"No turn begins at character {offset}.")
            end = formatted.index(self.closing, header.end())
            yield unescape(header[1]), unescape(formatted[header.end() : end])
            offset = end + len(self.closing)

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        first_char_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return re.compile("|".join([r"\\", *first_char_patterns]))

    @cached_property
    def _head(self) -> re.Pattern:
        opening = re.escape(self.opening)
        separator = re.escape(self.separator)
        return re.compile(rf"{opening}((?:\w|\\.)*){separator}", re.DOTALL)


CHATML = Template("<|im_start|>", "\n", "<|im_end|>\n", reserved=("<|endoftext|>",))


def unescape(text: str) -> str:
    """Remove the backslash escapes that a template added to a role or text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)
