"""Vectorized extraction of dense features for toxicity classification."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakemap.llm.words import split_words

# One whole-word lexicon and two stem lexicons. Stems also match inflections unseen in training.
STEM_LENGTHS = {"word": None, "long_stem": 5, "short_stem": 4}

# Common English insults, recognised even when there is too little labelled data to learn them.
INSULTS = """
    asshole bastard bitch cretin disgusting dumb dumbass fool freak idiot imbecile jerk loser moron
    pathetic scum scumbag stupid worthless
""".split()

# Second-person pronouns in English, German, Spanish and French.
_SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tú tu te ti tus usted ustedes vosotros
    toi ton ta tes vous votre
""".split()

# Digits and symbols used as substitutes for letters.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

_OBFUSCATION_PATTERN = r"[0-9@$]\pL|\pL[0-9]|\pL[*!_]+\pL|\pL[.-]\pL[.-]\pL"
_STRIP_CHARS = string.punctuation.replace("@", "").replace("$", "") + "«»“”‘’¡¿…"
_PROXIMITY_WINDOW = 4


class Tokens:
    """Dictionary-encoded tokens for a batch of texts. Each distinct token is processed once."""

    def __init__(self, texts: pa.Array):
        words = split_words(
            texts.cast(pa.large_binary()).to_pylist(), string.whitespace.encode()
        )
        encoded = words.values.dictionary_encode()
        self.counts = words.counts
        self.owners = words.owners
        self.spelling = encoded.indices.to_numpy()
        self.written = encoded.dictionary.cast(pa.string())
        self.bare = pc.utf8_trim(self.written, _STRIP_CHARS)
        self.disguised = pc.match_substring_regex(self.bare, _OBFUSCATION_PATTERN)
        lowercased = pc.utf8_lower(self.bare)
        deobfuscated = _deobfuscate(lowercased.filter(self.disguised))
        self.plain = pc.replace_with_mask(lowercased, self.disguised, deobfuscated)

    def terms(self, kind: str) -> pa.Array:
        """Return each distinct token's lookup key for the given kind of lexicon."""
        stem_length = STEM_LENGTHS[kind]
        return (
            pc.utf8_slice_codeunits(self.plain, 0, stem_length)
            if stem_length
            else self.plain
        )

    def among(self, words: Iterable[str]) -> np.ndarray:
        """Return a mask of the distinct tokens whose normalised form is in ``words``."""
        return np.asarray(pc.is_in(self.plain, pa.array(words, pa.string())))

    def places(self, vocab_mask) -> np.ndarray:
        """Return the positions of all occurrences of the distinct tokens selected by the mask."""
        return np.flatnonzero(np.asarray(vocab_mask)[self.spelling])

    def rate(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each text's count or total weight of these tokens, divided by its token count."""
        totals = np.bincount(
            self.owners[positions], weights, minlength=len(self.counts)
        )
        return totals / np.maximum(self.counts, 1)


@dataclass(frozen=True)
class Lexicon:
    """Terms and their toxicity weights from 0 to 1, with one weight column per version."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, term_ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
        """Look up the weight for each pair of term id and lexicon version."""
        return self.weights[term_ids, versions] if len(term_ids) else np.zeros(0)


@dataclass(frozen=True)
class Features:
    """A feature extractor using learned lexicons, keyed like ``STEM_LENGTHS``, and known insults."""

    lexicons: dict[str, Lexicon]
    insults: tuple[str, ...]

    @classmethod
    def from_plain(cls, payload: dict) -> "Features":
        """Deserialise the output of ``to_plain``."""
        lexicons = {
            kind: Lexicon(
                pa.array(list(entries), pa.string()), np.array(list(entries.values()))
            )
            for kind, entries in payload["lexicons"].items()
        }
        return cls(lexicons, tuple(payload["insults"]))

    def to_plain(self) -> dict:
        """Return the insults and each lexicon's term weights as a JSON-serialisable dict."""
        lexicons = {
            kind: dict(sorted(zip(lexicon.terms.to_pylist(), lexicon.weights.tolist())))
            for kind, lexicon in self.lexicons.items()
        }
        return {"insults": self.insults, "lexicons": lexicons}

    def of(self, texts: pa.Array, versions: np.ndarray) -> dict[str, np.ndarray]:
        """Compute features, keyed by name, using the given lexicon version for each text."""
        return dict(self._each(Tokens(texts), versions))

    def _each(
        self, tokens: Tokens, versions: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray]]:
        insults = tokens.places(tokens.among(self.insults))
        yield "insults", tokens.rate(insults)

        hostility = np.zeros(len(tokens.spelling))
        hostility[insults] = 1
        for kind, lexicon in self.lexicons.items():
            term_ids = (
                pc.index_in(tokens.terms(kind), lexicon.terms).fill_null(-1).to_numpy()
            )
            hits = tokens.places(term_ids >= 0)
            weights = lexicon.weigh(
                term_ids[tokens.spelling[hits]], versions[tokens.owners[hits]]
            )
            hostility[hits] = np.maximum(hostility[hits], weights)
            yield f"{kind}_density", tokens.rate(hits, weights**2)

        hostile_idx = np.flatnonzero(hostility)
        max_weights = np.zeros(len(tokens.counts))
        np.maximum.at(max_weights, tokens.owners[hostile_idx], hostility[hostile_idx])
        yield "strongest_term", max_weights
        density = tokens.rate(hostile_idx, hostility[hostile_idx] ** 2)
        yield "hostile_density", density
        yield "hostile_weight", density * tokens.counts

        pronoun_idx = tokens.places(tokens.among(_SECOND_PERSON_PRONOUNS))
        yield "second_person", tokens.rate(pronoun_idx)
        yield "aimed_at_reader", tokens.rate(
            _find_nearby_positions(hostile_idx, pronoun_idx, tokens.owners)
        )

        obfuscated_idx = tokens.places(tokens.disguised)
        yield "obfuscation", tokens.rate(obfuscated_idx)
        yield "obfuscated_hostility", tokens.rate(
            obfuscated_idx, hostility[obfuscated_idx]
        )
        yield "capitals", tokens.rate(tokens.places(pc.utf8_is_upper(tokens.bare)))
        yield "exclamations", tokens.rate(
            tokens.places(pc.ends_with(tokens.written, "!"))
        )
        yield "punctuation", tokens.rate(
            tokens.places(pc.not_equal(tokens.written, tokens.bare))
        )
        yield "log_words", np.log1p(tokens.counts)


def _deobfuscate(words: pa.Array) -> pa.Array:
    for symbol, letter in _LEETSPEAK_MAP.items():
        words = pc.replace_substring(words, symbol, letter)
    return pc.replace_substring_regex(
        pc.replace_substring(words, "!", "i"), "[*_.-]", ""
    )


def _find_nearby_positions(
    positions: np.ndarray, anchors: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Return the positions within ``_PROXIMITY_WINDOW`` tokens of an anchor in the same text."""
    keys, anchor_keys = (
        idx + doc_idx[idx] * _PROXIMITY_WINDOW for idx in (positions, anchors)
    )
    low, high = np.searchsorted(
        anchor_keys, [keys - _PROXIMITY_WINDOW, keys + _PROXIMITY_WINDOW + 1]
    )
    return positions[low < high]
