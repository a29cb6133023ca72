"""Token ids of texts, encoding each distinct piece of text once per worker.

A text is cut where white space follows another character, and where a plain
punctuation mark follows a run of letters or digits. The public tokenizers used
here end a token at both places, and no special string holds either, so the
pieces encode on their own exactly as they do inside the text. Natural text repeats most of
its pieces, so looking them up is many times faster than encoding whole texts.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable

# U+001C to U+001F count as white space in Python but not for the tokenizers.
PIECE = re.compile(r"\s*(?:[^\W_]+(?=[.,;:!?])|[\S\x1c-\x1f]+)|\s+")

BATCH_CHARS = 1 << 18
REMEMBERED_CHARS = 6 << 20


def tokenizer_path(name: str) -> str:
    """A tokenizer file: a full path, or a name in the folder that TOKENIZER_DIR names."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_tokenizer(name: str):
    """The tokenizer of a JSON file, kept for the life of the worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def balanced_batches(pieces: Iterable[str], limit: int = BATCH_CHARS) -> Iterable[list[str]]:
    """Group pieces so that every batch holds about the same amount of text."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece) + 16
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class PieceTable(dict):
    """What ``encode`` gives for each distinct piece, worked out in balanced batches."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        self.encode = encode
        self.chars = 0

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the pieces not seen yet. The table starts afresh when it has grown large."""
        if self.chars > REMEMBERED_CHARS:
            self.clear()
            self.chars = 0
        new = {piece for pieces in texts for piece in pieces if piece not in self}
        for batch in balanced_batches(new):
            self.update(zip(batch, self.encode(batch), strict=True))
        self.chars += sum(map(len, new))
