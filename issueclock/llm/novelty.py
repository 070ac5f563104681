"""Score how much a string resembles a random key by its zstandard dictionary compression cost.

The dictionary has two parts. Its content (common identifiers and the string's context) makes
matching substrings nearly free to encode. Its entropy table, trained on the identifiers' letters,
makes other words cheap too, while random digits, capitals and rare letters remain expensive. The
cost is then normalized by that of random keys with the same length and alphabet.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from statistics import fmean
from string import ascii_letters, ascii_lowercase, digits, punctuation

import zstandard

MAX_DICTIONARY_BYTES = 1024 * 1024

# Key alphabets, smallest first: hex, hyphenated hex, letters, base36, base64, all visible ASCII.
ALPHABETS = (
    f"{digits}abcdef",
    f"{digits}abcdef-",
    ascii_lowercase,
    ascii_lowercase + digits,
    f"{ascii_letters}{digits}+/=_-",
    ascii_letters + digits + punctuation,
)
# The baseline cost is averaged over this many keys, or fewer if long keys fill the byte budget.
RANDOM_KEYS, RANDOM_BYTES = 16, 8_192

# Costs are only accurate to a byte or two, so this margin lowers the score of short strings.
MARGIN_BYTES = 2

# Higher levels weigh the cost of each match and skip the short matches that make up identifiers.
COMPRESSION_LEVEL = 6

_SEPARATORS = ("", " ", " ", "_", "_", "-", ".", "/")


@dataclass(frozen=True)
class CompressionDictionary:
    """A zstandard ``dictionary`` and the ``filler`` padding appended to every measured string.

    Without padding, short inputs would be stored uncompressed regardless of the entropy table.
    """

    dictionary: bytes
    filler: bytes

    @classmethod
    def of(cls, identifiers: Sequence[str]) -> CompressionDictionary:
        variants = [f"_{word}_{word.capitalize()} {word}" for word in identifiers]
        content = " ".join(
            [*variants, digits, f"{digits[1:]}0", ascii_lowercase]
        ).encode()
        if not identifiers or len(content) > MAX_DICTIONARY_BYTES:
            raise ValueError(
                f"there must be identifiers, of at most {MAX_DICTIONARY_BYTES} bytes"
            )
        rng = random.Random(0)

        def generate_anagrams(count: int) -> bytes:
            """Shuffle identifiers' letters to avoid matches, so all count in the entropy table."""
            words = (
                "".join(rng.sample(w, len(w)))
                for w in rng.choices(identifiers, k=count)
            )
            mixed_case = (
                word.title() if rng.random() < 0.3 else word for word in words
            )
            return "".join(
                word + rng.choice(_SEPARATORS) for word in mixed_case
            ).encode()

        samples = [generate_anagrams(8) for _ in range(2_000)]
        entropy_tables = zstandard.train_dictionary(
            256, samples, k=32, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
        return cls(entropy_tables + content, generate_anagrams(16) + bytes(64))

    def novelty(self, candidate: str, context: str = "") -> float:
        """Return about 1 for long random keys, 0.5 for unknown words, and less for known words."""
        # Remove the candidate from its context: a key that appears twice is still a secret.
        context = context.replace(candidate, "")
        if candidate.isupper():
            candidate = candidate.lower()
            context = context.lower()
        chars = set(candidate)
        alphabet = next(
            (charset for charset in ALPHABETS if chars.issubset(charset)), ALPHABETS[-1]
        )
        length = len(candidate.encode())
        cost_ratio = self.meter(context)(candidate) / _estimate_random_cost(
            self, alphabet, length
        )
        return max(cost_ratio - MARGIN_BYTES / length, 0.0)

    def meter(self, context: str) -> Callable[[str], int]:
        """Return a function that measures the compressed bytes a string adds given ``context``."""
        context_dict = zstandard.ZstdCompressionDict(self.dictionary + context.encode())
        compress = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, dict_data=context_dict
        ).compress
        overhead = len(compress(self.filler))
        return lambda text: len(compress(text.encode() + self.filler)) - overhead


@lru_cache(maxsize=4_096)
def _estimate_random_cost(
    primer: CompressionDictionary, alphabet: str, length: int
) -> float:
    rng = random.Random(length)
    cost_fn = primer.meter("")
    n_samples = min(RANDOM_KEYS, 1 + RANDOM_BYTES // length)
    return max(
        fmean(
            cost_fn("".join(rng.choices(alphabet, k=length))) for _ in range(n_samples)
        ),
        1,
    )
