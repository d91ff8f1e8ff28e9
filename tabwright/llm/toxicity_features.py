"""Dense features for toxicity prediction, computed independently for each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.support.arrays import lengths_to_offsets
from tabwright.llm.support.texts import (
    TokenizedTexts,
    build_byte_table,
    from_bytes,
    split_words,
    to_bytes,
)

# Common insults and profanity in English, German, French and Spanish. More are learned in training.
INSULTS = """
    asshole bastard bitch crap creep disgusting dumb fool freak fuck fucking garbage idiot idiots
    imbecile jerk loser losers moron morons pathetic scum shit stupid trash ugly useless worthless
    abschaum arschloch blöd depp dumm dummkopf mistkerl scheiße trottel versager vollidiot
    abruti connard connasse crétin débile imbécile merde minable ordure salaud
    asqueroso basura cabrón estúpido gilipollas idiota imbécil inútil mierda pendejo
""".split()

# Second-person pronouns in the same languages.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú usted ustedes vosotros
""".split()

# A term is a whole word (length 0) or a prefix of one of these lengths, to match inflected forms.
TERM_LENGTHS = (0, 4, 5, 6, 7)

# Bit flags for lexicon membership.
BUILT_IN = 1
STRONG_WORD = 2
MILD_WORD = 4
STRONG_STEM = 8
MILD_STEM = 16
_LEXICON_MASKS = {
    "strong": BUILT_IN | STRONG_WORD | STRONG_STEM,
    "any": BUILT_IN | STRONG_WORD | MILD_WORD | STRONG_STEM | MILD_STEM,
    "built_in": BUILT_IN,
    "strong_word": STRONG_WORD,
    "mild_word": MILD_WORD,
    "strong_stem": STRONG_STEM,
    "mild_stem": MILD_STEM,
}
_RATE_FEATURES = (
    "second_person",
    "aimed_insult",
    "capitals",
    "exclamation",
    "symbols",
    "disguised",
    "stretched",
    "spelled_out",
)
FEATURES = (
    *(
        f"{name}_{measure}"
        for name in _LEXICON_MASKS
        for measure in ("density", "hits")
    ),
    *(f"{name}_rate" for name in _RATE_FEATURES),
    "second_person_proximity",
    "words",
)

# Symbols that can replace a letter or signal anger are not delimiters, so they stay in the token.
_TOKEN_BYTE_TABLE = build_byte_table(b"\"'(),-./:;<=>[\\]^_`{|}~", lower=False)
_LEETSPEAK_BYTE_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
_PROXIMITY_WINDOW_WORDS = 4


class Term(NamedTuple):
    """A learned word or stem and the bit flag of its lexicon."""

    length: int
    text: str
    lexicon: int


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _TOKEN_BYTE_TABLE)


def deobfuscate_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return normalised tokens (``1D10OOT!!`` becomes ``idiot``) and a mask of elongated ones."""
    trimmed = pc.ascii_ltrim(
        pc.ascii_rtrim(pc.utf8_lower(tokens), "!?*#%&+$@"), "!?*#%&+"
    )
    data, offsets = to_bytes(trimmed)
    letters = np.frombuffer(data.translate(_LEETSPEAK_BYTE_TABLE), np.uint8)
    is_repeat = np.zeros(len(letters) + 2, bool)
    is_repeat[2:-1] = letters[1:] == letters[:-1]
    is_repeat[offsets + 1] = False
    keep_mask = ~(is_repeat[1:-1] & (is_repeat[:-2] | is_repeat[2:]))
    new_offsets = lengths_to_offsets(keep_mask)[offsets]
    is_elongated = np.diff(new_offsets) < np.diff(offsets)
    return from_bytes(letters[keep_mask].tobytes(), new_offsets), is_elongated


def extract_terms(words: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield ``(length, terms)`` for each term length, with nulls for words that are too short."""
    word_lengths = pc.utf8_length(words)
    for length in TERM_LENGTHS:
        terms = pc.utf8_slice_codeunits(words, 0, length) if length else words
        yield length, pc.if_else(
            pc.greater_equal(word_lengths, max(length, 1)), terms, None
        )


class Featurizer:
    """Converts texts to a matrix with one column per ``FEATURES`` entry, using learned terms."""

    def __init__(self, terms: Iterable[Term]) -> None:
        flags = {length: {} for length in TERM_LENGTHS}
        for term in [*terms, *(Term(0, word, BUILT_IN) for word in INSULTS)]:
            flags[term.length][term.text] = (
                flags[term.length].get(term.text, 0) | term.lexicon
            )
        self._lookups = {
            length: (
                pa.array(list(term_flags), pa.large_string()),
                np.array([*term_flags.values(), 0], "u1"),
            )
            for length, term_flags in flags.items()
        }

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words = split_tokens(texts)
        tokens = words.vocabulary
        codes = words.codes
        rows = words.rows()
        normalised, is_elongated = deobfuscate_tokens(tokens)
        lexicon_flags = np.zeros(len(tokens), np.uint8)
        for length, terms in extract_terms(normalised):
            known_terms, flags = self._lookups[length]
            lexicon_flags |= flags[
                pc.index_in(terms, known_terms).fill_null(-1).to_numpy()
            ]

        def find_positions(vocabulary_mask: pa.Array | np.ndarray) -> np.ndarray:
            return np.flatnonzero(np.asarray(vocabulary_mask)[codes])

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.bincount(rows[positions], minlength=len(texts))

        insults = find_positions(lexicon_flags > 0)
        pronouns = find_positions(
            pc.is_in(normalised, pa.array(SECOND_PERSON_PRONOUNS, normalised.type))
        )
        distances = _compute_nearest_distances(insults, pronouns, rows)
        proximity = np.zeros(len(texts))
        np.maximum.at(proximity, rows[insults], 1 / (1 + distances))
        token_lengths = pc.utf8_length(tokens).to_numpy()
        single_chars = find_positions(token_lengths == 1)
        is_third_consecutive = (single_chars[2:] - single_chars[:-2] == 2) & (
            rows[single_chars[2:]] == rows[single_chars[:-2]]
        )
        matches = {
            "second_person": pronouns,
            "aimed_insult": insults[distances <= _PROXIMITY_WINDOW_WORDS],
            "capitals": find_positions(
                np.asarray(pc.utf8_is_upper(tokens)) & (token_lengths > 1)
            ),
            "exclamation": find_positions(
                pc.or_(pc.ends_with(tokens, "!"), pc.ends_with(tokens, "?"))
            ),
            "symbols": find_positions(pc.invert(pc.utf8_is_alnum(tokens))),
            "disguised": find_positions(_is_obfuscated(tokens)),
            "stretched": find_positions(is_elongated),
            "spelled_out": single_chars[2:][is_third_consecutive],
        }

        per_word = 1 / words.lengths.clip(min=1)
        features = {"second_person_proximity": proximity, "words": words.lengths}
        features |= {
            f"{name}_rate": count_per_text(positions) * per_word
            for name, positions in matches.items()
        }
        for name, mask in _LEXICON_MASKS.items():
            hits = count_per_text(insults[lexicon_flags[codes[insults]] & mask > 0])
            features |= {f"{name}_hits": hits, f"{name}_density": hits * per_word}
        return np.column_stack([features[name] for name in FEATURES])


def _is_obfuscated(tokens: pa.Array) -> np.ndarray:
    """Return a mask of the tokens that have digits or symbols between letters."""
    mask = ~np.asarray(pc.utf8_is_alpha(tokens))
    matches = pc.match_substring_regex(tokens.filter(mask), r"\pL[0-9@$!*#]+\pL")
    mask[np.flatnonzero(mask)] = np.asarray(matches)
    return mask


def _compute_nearest_distances(
    positions: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest target in the same text, or infinity."""
    nearest = np.full(len(positions), np.inf)
    if len(targets):
        next_index = np.searchsorted(targets, positions)
        for index in (next_index - 1, next_index):
            target = targets.take(index, mode="clip")
            distance = np.where(
                rows[target] == rows[positions], np.abs(target - positions), np.inf
            )
            nearest = np.minimum(nearest, distance)
    return nearest
