"""Synthetic text generators for tests."""

import random

SYLLABLES = "ka lo mi ren tu sha vo ne dri pa zé qui bo lan ste fü".split()


def words(seed, count, syllables=SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def text(seed, count, syllables=SYLLABLES):
    return " ".join(words(seed, count, syllables))


def apply_random_edits(base_words, seed, n_edits):
    """Return a copy of the words with random substitutions, deletions and insertions."""
    rng = random.Random(seed)
    edited = list(base_words)
    for edit_index in range(n_edits):
        position = rng.randrange(len(edited))
        edited[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return edited


def collect_by_id(df):
    return {row[0]: row for row in df.collect()}
