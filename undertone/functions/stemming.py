"""Porter stemmer for English, based on Porter (1980), "An Algorithm for Suffix Stripping"."""

from collections import defaultdict
from collections.abc import Callable, Iterable

# Suffix tables for steps 1a, 2, 3 and 4 of the paper, in that order.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
COMPOUND_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()

# Map vowels to "v" and other characters to "c". "y" is resolved later because it depends on the preceding letter.
_LETTER_KINDS = defaultdict(lambda: "c", str.maketrans("aeiouy", "vvvvvy"))


def _splitter(suffixes: Iterable[str]) -> Callable[[str], tuple[str, str]]:
    """Return a function that splits a word into its base and longest matching suffix (empty if none matches)."""
    longest_first = tuple(sorted(suffixes, key=len, reverse=True))

    def split(word: str) -> tuple[str, str]:
        if not word.endswith(longest_first):
            return word, ""
        suffix = next(filter(word.endswith, longest_first))
        return word.removesuffix(suffix), suffix

    return split


_split_plural = _splitter(PLURAL_SUFFIXES)
_split_participle = _splitter(["eed", "ed", "ing"])
_split_final = _splitter(FINAL_SUFFIXES)
_SUFFIX_RULES = [
    (_splitter(rules), rules) for rules in (COMPOUND_SUFFIXES, DERIVED_SUFFIXES)
]


def stem(token: str) -> str:
    """Return the stem of a lowercase token. Tokens shorter than three characters are returned unchanged."""
    if len(token) < 3:
        return token
    base, suffix = _split_plural(token)
    word = _strip_participle(base + PLURAL_SUFFIXES.get(suffix, ""))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for split, rules in _SUFFIX_RULES:
        base, suffix = split(word)
        if suffix and _measure(base) > 0:
            word = base + rules[suffix]
    base, suffix = _split_final(word)
    if suffix and _measure(base) > 1 and (suffix != "ion" or base.endswith(("s", "t"))):
        word = base
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _cv_pattern(word: str) -> str:
    """Encode vowels as ``v`` and other characters as ``c``. ``y`` counts as a vowel after a consonant."""
    return (
        word.translate(_LETTER_KINDS)
        .replace("cy", "cv")
        .replace("yy", "cv")
        .replace("y", "c")
    )


def _measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Return whether the word is a single short syllable like ``hop`` or ``fil``, which keeps a final ``e``."""
    pattern = _cv_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _strip_participle(word: str) -> str:
    base, suffix = _split_participle(word)
    if suffix == "eed":
        return base + "ee" if _measure(base) > 0 else word
    if not suffix or "v" not in _cv_pattern(base):
        return word
    if base[-2:] == base[-1] * 2 and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base
