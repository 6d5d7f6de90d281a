"""Token ids of many texts with a cache of short stretches.

Words repeat, so a worker encodes each stretch of text once and joins the
remembered ids. The caller's ``split`` must cut only where the tokenizer
itself always starts anew; the joined ids are then those of the whole text.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

LONGEST_KEPT = 64
CHUNK = 1 << 16  # characters of new stretches encoded as one text
AT_ONCE = 4  # such texts encoded in parallel


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def as_bytes(ids: Iterable[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if values.itemsize != 4:
        raise ValueError("this platform has no 32-bit unsigned integers")
    return values.tobytes()


class StretchIds(dict):
    """Stretch of text -> its token ids as bytes.

    New stretches are encoded together, as one text with ``glue`` between
    them. Their tokens must not depend on it; stretches for which ``alone``
    holds are encoded one by one. ``token_bytes``, the number of bytes of text
    that each id stands for, spares asking the tokenizer where tokens begin.

    Holds two generations of up to ``room`` stretches. When the newer one is
    full it becomes the older one, from which stretches still in use return.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        split: Callable[[str], list[str]],
        glue: str,
        alone: Callable[[str], bool] = lambda stretch: False,
        token_bytes: np.ndarray | None = None,
        room: int = 300_000,
    ):
        super().__init__()
        self.glue, self.alone = glue, alone
        self.tokenizer, self.split, self.room = tokenizer, split, room
        self.token_bytes = token_bytes
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        parts = [self.split(text) for text in texts]
        absent = set().union(*parts).difference(self)
        self.update((stretch, self.older[stretch]) for stretch in absent if stretch in self.older)
        new = [stretch for stretch in absent if stretch not in self]
        self._add(new)
        ids = [b"".join(map(self.__getitem__, part)) for part in parts]
        for stretch in new:
            if len(stretch) > LONGEST_KEPT:
                del self[stretch]
        if len(self) > self.room:
            self.older = dict(self)
            self.clear()
        return ids

    def _add(self, new: list[str]) -> None:
        single = [stretch for stretch in new if self.alone(stretch)]
        for stretch, encoding in zip(single, self.tokenizer.encode_batch(single, add_special_tokens=False), strict=True):
            self[stretch] = as_bytes(encoding.ids)
        chunks: list[list[str]] = []
        length = CHUNK
        for stretch in new:
            if not self.alone(stretch):
                if length >= CHUNK:
                    chunks.append([])
                    length = 0
                chunks[-1].append(stretch)
                length += len(stretch)
        for i in range(0, len(chunks), AT_ONCE):
            self._add_chunks(chunks[i : i + AT_ONCE])

    def _add_chunks(self, chunks: list[list[str]]) -> None:
        """Encode each chunk's stretches as one text, the chunks in parallel."""
        texts = [self.glue + self.glue.join(chunk) for chunk in chunks]
        encode = self.tokenizer.encode_batch if self.token_bytes is None else self.tokenizer.encode_batch_fast
        for stretches, text, encoding in zip(chunks, texts, encode(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoding.ids, "<u4")
            if self.token_bytes is None:
                starts = np.array([start for start, _ in encoding.offsets], np.int64)
            else:
                starts = np.cumsum(self.token_bytes[ids]) - self.token_bytes[ids]
            in_bytes = self.token_bytes is not None and not text.isascii()
            sizes = np.array([len(s.encode()) if in_bytes else len(s) for s in stretches])
            ends = np.cumsum(sizes + len(self.glue))
            of = np.searchsorted(ends, starts, side="right")
            inside = starts >= np.append(ends - sizes, len(self.glue) + ends[-1])[of]
            data = ids[inside].tobytes()
            bounds = (4 * np.searchsorted(of[inside], np.arange(len(stretches) + 1))).tolist()
            self.update((s, data[a:b]) for s, a, b in zip(stretches, bounds, bounds[1:]))
