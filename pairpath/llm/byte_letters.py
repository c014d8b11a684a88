"""How byte-level vocabularies spell bytes.

Bytes with a printable Latin-1 character are written as that character, the others, in
order, as the characters from U+0100 on.
"""

from __future__ import annotations

_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTED]

# For ``str.translate`` on a text whose characters stand for bytes.
BYTE_LETTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(_OTHERS)}
