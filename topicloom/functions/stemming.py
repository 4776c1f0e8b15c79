"""The Porter (1980) stemmer with common extensions. Spark has no built-in equivalent."""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from topicloom.functions.arrays import list_lengths, build_list_array

# Irregular forms and their stems, matched before lowercasing.
IRREGULAR_STEMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "inning": "inning",
    "innings": "inning",
    "outing": "outing",
    "outings": "outing",
    "canning": "canning",
    "cannings": "canning",
    "news": "news",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Porter step 2: double suffixes and the single suffixes that replace them.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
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
    "fulli": "ful",
}

# Porter step 3: derivational suffixes and their replacements.
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}

# Porter step 4: suffixes removed from stems with a measure greater than 1.
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

STEM_CACHE_SIZE = 1 << 18

_MAX_SUFFIX_LENGTH = max(map(len, DOUBLE_SUFFIXES))
_DERIVATIONAL_SUFFIXES = ("i", "ator", *DERIVED_SUFFIXES, *FINAL_SUFFIXES)
_ALL_SUFFIXES = ("s", "ed", "ing", "y", "e", "ll", *_DERIVATIONAL_SUFFIXES)

# During stemming, a y that acts as a consonant is marked as Y.
_CONSONANT_Y = re.compile(r"(^|[aeiouy])y")
_VOWEL = re.compile(r"[aeiouy]")
_SYLLABLE_END = re.compile(r"[aeiouy][^aeiouy]")
_SHORT_ENDING = re.compile(r"([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])\Z")
_DOUBLED_ENDING = re.compile(r"(([^aeiouylsz])\2|yY)\Z")


def stem_tokens(tokens: Column | str) -> Column:
    """Stem each token in an array column, preserving order.

    The Python stemmer runs only on a batch's distinct tokens that miss the task's LRU cache.
    """

    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = lru_cache(STEM_CACHE_SIZE)(porter_stem)
        for token_lists in batches:
            encoded = token_lists.flatten().dictionary_encode()
            stems = pa.array(
                map(cached_stem, encoded.dictionary.to_numpy(zero_copy_only=False)),
                pa.string(),
            )
            yield build_list_array(
                stems.take(encoded.indices), list_lengths(token_lists)
            )

    return arrow_udf(stem_batches, "array<string>")(tokens)


def porter_stem(token: str) -> str:
    """Return the lowercase stem of a token. Tokens shorter than three characters are unchanged."""
    if token in IRREGULAR_STEMS:
        return IRREGULAR_STEMS[token]
    if len(token) <= 2:
        return token
    word = token.lower()
    if not word.endswith(_ALL_SUFFIXES):
        return word
    if "y" in word:
        word = _CONSONANT_Y.sub(r"\1Y", word)
    return _strip_final_e_and_l(
        _strip_derivational_suffixes(_strip_inflectional_suffixes(word))
    ).replace("Y", "y")


def _measure(stem: str) -> int:
    return len(_SYLLABLE_END.findall(stem))


def _strip_inflectional_suffixes(word: str) -> str:
    """Remove plural and participle suffixes and replace a final vowel y with i."""
    if len(word) == 4 and word.endswith("ies"):
        return word[:-1]
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif word.endswith("s") and not word.endswith("ss"):
        word = word[:-1]

    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) else word
    stem = (
        word[:-2] if word.endswith("ed") else word[:-3] if word.endswith("ing") else ""
    )
    if _VOWEL.search(stem):
        if _DOUBLED_ENDING.search(stem):
            word = stem[:-1]
        elif stem.endswith(("at", "bl", "iz")) or _is_short_stem(stem):
            word = stem + "e"
        else:
            word = stem
    return word[:-1] + "i" if len(word) > 2 and word.endswith("y") else word


def _strip_derivational_suffixes(word: str) -> str:
    """Remove derivational suffixes, outermost first."""
    if not word.endswith(_DERIVATIONAL_SUFFIXES):
        return word
    if word.endswith("alli") and _measure(word[:-4]):
        word = word[:-2]
    elif word.endswith("logi") and _measure(word[:-3]):
        word = word[:-1]
    word = _replace_longest_suffix(word, DOUBLE_SUFFIXES, 1)
    word = _replace_longest_suffix(word, DERIVED_SUFFIXES, 1)
    if word.endswith("ion") and not word.endswith(("sion", "tion")):
        return word
    return _replace_longest_suffix(word, FINAL_SUFFIXES, 2)


def _strip_final_e_and_l(word: str) -> str:
    """Remove a silent final e, and reduce a final ll to l if the measure is greater than 1."""
    if word.endswith("e") and _measure(word[:-1]) and not _is_short_stem(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _is_short_stem(stem: str) -> bool:
    return _measure(stem) == 1 and bool(_SHORT_ENDING.search(stem))


def _replace_longest_suffix(
    word: str, replacements: dict[str, str], min_measure: int
) -> str:
    for length in range(_MAX_SUFFIX_LENGTH, 1, -1):
        stem, suffix = word[:-length], word[-length:]
        if suffix in replacements:
            return (
                stem + replacements[suffix] if _measure(stem) >= min_measure else word
            )
    return word
