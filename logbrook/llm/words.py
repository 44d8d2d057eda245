"""Words of very long texts in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

SPACE = b" \t\n\r\x0b\x0c"


def word_blocks(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """All white-space-separated words of a UTF-8 text, in lists of about ``size`` bytes.

    White space is the space and the ASCII controls 9 to 13; no word is cut.
    """
    if len(data) <= size:
        yield data.split()
        return
    start = 0
    while start < len(data):
        end = min(start + size, len(data))
        while end < len(data) and data[end] not in SPACE:
            end += 1
        yield data[start:end].split()
        start = end
