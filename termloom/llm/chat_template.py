"""Chat template formatting, parsing and token counting."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

# Pre-tokenization regex for the default byte-level BPE vocabulary.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in word length, so tokens are counted in chunks. Where possible, a chunk
# ends before a space so that the split does not change the tokenization.
_CHUNK_PATTERN = re.compile(r".{1,2048}(?:(?<=\S)(?= )|\Z)|.{1,2048}", re.DOTALL)
_DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat turn format: ``start``, role, ``separator``, text, ``end``. Each marker is one token.

    To prevent special token injection, roles and texts are escaped. This covers the markers and
    the ``reserved`` tokens of other templates and tokenizers. Escaping inserts a backslash after a
    token's first character, even if the token is already escaped, so it is fully reversible.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls} | {"\\"}
        if any(
            len(token) < 2 or first_chars & set(token[1:]) for token in self.controls
        ):
            raise ValueError(
                "a control string needs a first character that none has further on"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """All special tokens that require escaping."""
        return (self.start, self.separator, self.end, *self.reserved)

    @cached_property
    def _control(self) -> re.Pattern:
        patterns = (rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in self.controls)
        return re.compile("|".join(patterns))

    def escape(self, text: str) -> str:
        """Escape all special tokens in the text."""
        return self._control.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return self._control.sub(lambda match: match[0].replace("\\", "", 1), text)

    def head(self, role: str) -> str:
        """Return the header that precedes a turn's text."""
        return f"{self.start}{self.escape(role)}{self.separator}"

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn of a formatted conversation."""
        for turn in formatted.split(self.end)[:-1]:
            role, _, text = turn.removeprefix(self.start).partition(self.separator)
            yield self.unescape(role), self.unescape(text)


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a ``.tiktoken`` rank file, serialized with tasks so executors need no file."""

    ranks: bytes
    pattern: str = _PRETOKENIZER_PATTERN

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """Read a rank file, defaulting to the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
        rank_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
        )
        return cls(rank_file.read_bytes())

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text."""
        entries = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            "chat", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: sum(
            map(len, map(encoding.encode_ordinary, _CHUNK_PATTERN.findall(text)))
        )
