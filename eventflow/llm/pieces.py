"""Split texts into the pieces within which a byte-level BPE vocabulary merges.

Byte-pair merges never cross these pieces, so counts and ids of a text are
those of its pieces, and pieces repeat often enough to be worth remembering.
"""

from __future__ import annotations

import re

import regex

#: How byte-level BPE vocabularies of this family split text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
_any_text = regex.compile(SPLIT).findall
#: The same split in the faster engine of the standard library, right for texts without a match of _RARE.
_common_text = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+").findall
#: Characters that the two engines may class differently: separators, fractions, superscripts, other scripts.
_RARE = re.compile("[^\t-\r -~ -±´-¸º»¿-ɏ‐-‧€]").search


def splitter(special: list[str]):
    """A function from a text to its pieces; each string of ``special`` is a piece of its own."""
    apart = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")").split if special else None

    def plain(text: str) -> list[str]:
        return (_any_text if _RARE(text) else _common_text)(text)

    def pieces(text: str) -> list[str]:
        if not any(s in text for s in special):
            return plain(text)
        found = []
        for k, part in enumerate(apart(text)):
            found += [part] if k % 2 else plain(part)
        return found

    return pieces
