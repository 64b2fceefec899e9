"""Dense feature extraction for text toxicity classification."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from nightledger.llm.words import (
    ALPHANUMERIC_CODES,
    TokenizedTexts,
    as_lists,
    counts_to_bounds,
)

FEATURES = (
    *(
        f"{kind}_{measure}"
        for kind in ("word", "stem")
        for measure in ("hits", "share", "density", "evidence", "peak")
    ),
    "listed_share",
    "second_person_density",
    "hits_near_second_person",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)
# A lexicon holds whole words and prefixes (stems) of these lengths. Stems also match inflections and compounds.
STEM_LENGTHS = range(3, 8)
NEAR_WORDS = 5
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves
    tu toi vous votre vos
    du dich dir dein deine euch
    tú tus usted ustedes vosotros
"""

_CAPITAL, _PUNCTUATION, _EXCLAMATION, _LETTER, _DISGUISE = (
    1 << bit for bit in range(5)
)
_CHARACTER_CLASSES = np.array(
    [
        _CAPITAL * c.isupper()
        + _PUNCTUATION * (c.isprintable() and not c.isalnum() and not c.isspace())
        + _EXCLAMATION * (c in "!?")
        + _LETTER * c.isalpha()
        + _DISGUISE * (c in "!#$*013457@")
        for c in map(chr, range(0x3400 + 1))
    ],
    np.uint8,
)


def _iter_term_hashes(
    tokens: TokenizedTexts,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes, first for whole words and then for each stem length."""
    yield np.arange(len(tokens.hashes)), tokens.hashes
    for length in STEM_LENGTHS:
        word_indices = np.flatnonzero(tokens.lengths >= length)
        yield word_indices, tokens.characters.of(tokens.starts[word_indices], length)


def counted_terms(texts: list[str]) -> pa.StructArray:
    """Return each text's distinct word and stem hashes (`term`) and their term frequencies (`uses`)."""
    tokens = TokenizedTexts(texts, ALPHANUMERIC_CODES)
    word_indices, terms = map(
        np.concatenate, zip(*_iter_term_hashes(tokens), strict=True)
    )
    order = np.argsort(word_indices, kind="stable")
    terms, bounds = terms[order].view(np.int64), np.searchsorted(
        word_indices[order], tokens.bounds
    )
    term_counts = [
        np.unique(terms[start:end], return_counts=True)
        for start, end in pairwise(bounds)
    ]
    return pa.array(
        term_counts, pa.struct(dict.fromkeys(("term", "uses"), pa.list_(pa.int64())))
    )


def _count_character_features(tokens: TokenizedTexts) -> list[np.ndarray]:
    """Count capitals, punctuation, exclamation or question marks, and obfuscations (`id1ot`, `looooser`) per text."""
    classes = _CHARACTER_CLASSES.take(tokens.codes, mode="clip")
    is_letter = classes & _LETTER > 0
    is_repeat = tokens.folded[1:] == tokens.folded[:-1]
    is_obfuscated = (
        is_letter[:-2]
        & is_letter[2:]
        & ((classes[1:-1] & _DISGUISE > 0) | is_repeat[1:] & is_repeat[:-1])
    )
    masks = [
        *(classes & flag > 0 for flag in (_CAPITAL, _PUNCTUATION, _EXCLAMATION)),
        is_obfuscated,
    ]
    return [
        np.diff(np.searchsorted(np.flatnonzero(mask), tokens.text_bounds))
        for mask in masks
    ]


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Sorted term hashes and their toxicity weights (`evidence`)."""

    terms: np.ndarray
    evidence: np.ndarray

    def _word_evidence(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each word's whole-word weight in row 0 and its maximum stem weight in row 1."""
        prefilter = np.zeros(1 << 20, bool)
        prefilter[self.terms >> 44] = True
        word_evidence = np.zeros((2, len(tokens.hashes)))
        for kind, (word_indices, terms) in enumerate(_iter_term_hashes(tokens)):
            candidates = np.flatnonzero(prefilter[(terms >> 44).view(np.int64)])
            lexicon_indices = np.minimum(
                np.searchsorted(self.terms, terms[candidates]), len(self.terms) - 1
            )
            evidence = self.evidence[lexicon_indices] * (
                self.terms[lexicon_indices] == terms[candidates]
            )
            np.maximum.at(
                word_evidence[min(kind, 1)], word_indices[candidates], evidence
            )
        return word_evidence

    def features(self, texts: list[str]) -> pa.ListArray:
        """Return a feature vector for each text, in `FEATURES` order."""
        tokens = TokenizedTexts(texts, ALPHANUMERIC_CODES)
        n_words = np.maximum(np.diff(tokens.bounds), 1)
        n_characters = np.diff(tokens.text_bounds)

        def sum_by_text(
            word_indices: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(tokens.owners[word_indices], weights, len(texts))

        columns = []
        evidence = self._word_evidence(tokens)
        for scores in evidence:
            hits = np.flatnonzero(scores)
            peaks = np.zeros(len(texts))
            np.maximum.at(peaks, tokens.owners[hits], scores[hits])
            # The unweighted share is comparable across languages; evidence is higher in languages with more labels.
            columns += [sum_by_text(hits), sum_by_text(hits) / n_words]
            # Squaring lets a few strong terms outweigh the many weak matches found in any long text.
            columns += [
                sum_by_text(hits, scores[hits]) / n_words,
                sum_by_text(hits, scores[hits] ** 2),
                peaks,
            ]

        is_pronoun = np.isin(
            tokens.hashes, TokenizedTexts([SECOND_PERSON], ALPHANUMERIC_CODES).hashes
        )
        pronoun_cumsum = counts_to_bounds(is_pronoun)
        hits = np.flatnonzero(evidence.any(axis=0))
        window_starts = np.maximum(
            hits - NEAR_WORDS, tokens.bounds[tokens.owners[hits]]
        )
        window_ends = np.minimum(
            hits + NEAR_WORDS + 1, tokens.bounds[tokens.owners[hits] + 1]
        )
        hits_near_pronoun = hits[
            pronoun_cumsum[window_ends] > pronoun_cumsum[window_starts]
        ]
        columns += [
            sum_by_text(hits) / n_words,
            sum_by_text(np.flatnonzero(is_pronoun)) / n_words,
            sum_by_text(hits_near_pronoun),
        ]

        *character_counts, obfuscations = _count_character_features(tokens)
        columns += [
            *(count / n_characters for count in character_counts),
            obfuscations / n_words,
            n_words,
        ]
        return as_lists(np.stack(columns, axis=1, dtype=np.float64))
