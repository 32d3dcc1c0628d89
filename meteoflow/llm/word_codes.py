"""Words as 64-bit codes, so that windows of words can be hashed and compared as arrays."""

from __future__ import annotations

import re
from hashlib import blake2b

import numpy as np

NUMBER, NAME, UNIT = (np.uint64(x) for x in (8, 16, 24))
UNITS = frozenset("""mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer
kilometers kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons tonne tonnes
ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hr hour hours day days week weeks month
months year years usd eur gbp dollar dollars euro euros cent cents percent degree degrees celsius fahrenheit mph kph w kw watt
watts v volt volts j joule joules""".split())
#: Anything but letters and digits around a word; and punctuation alone, without symbols.
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
PUNCTUATION = re.compile(r"""^["'(\[{¿¡«“‘]+|[.,;:!?"')\]}»”’]+$""")


class WordCodes(dict):
    """Maps a word between white space to its code, whose three low bits are flags.

    Bit 0: the word is capitalised, not in capitals; bit 1: a sentence may end behind it; bit 2: the
    word is only what ``edges`` takes off.  The rest is a hash of the word in lower case
    without its edges or, with ``typed``, the code of a number or unit.  At most ``limit``
    words are kept.
    """

    def __init__(self, edges: re.Pattern = EDGES, typed: bool = True, limit: int = 250_000):
        super().__init__()
        self.edges, self.typed, self.limit = edges, typed, limit

    def __missing__(self, word: str) -> int:
        bare = self.edges.sub("", word)
        low = bare.lower()
        if self.typed and any(map(str.isdigit, bare)):
            code = int(NUMBER)
        elif self.typed and low in UNITS:
            code = int(UNIT)
        else:
            code = int.from_bytes(blake2b(low.encode(), digest_size=8).digest(), "little") & ~7 or 32
        code |= (bare[:1].isupper() and bare[1:2].islower()) | 2 * (word.rstrip("\"')]»”’*#%$&")[-1:] in (".", "!", "?", ":", "")) | 4 * (not bare)
        if len(self) < self.limit:
            self[word] = code
        return code

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def windows(codes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` codes; empty if there are fewer."""
    n = len(codes) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    for at in range(width if n > 0 else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[at:at + n]
    return mixed(out)
